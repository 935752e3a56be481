import pytest

EXTRA = "body string, keep_id long, size long, id long, rank int, document string"


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from (doc_id, text) pairs, with NULLs in the other columns and extra columns whose
    names the operators use themselves."""

    def make(rows, sources=("a", None, "b")):
        return spark.createDataFrame(
            [(i, t, sources[n % len(sources)], None, None, 7, None, 1, None) for n, (i, t) in enumerate(rows)],
            f"doc_id long, text string, source string, {EXTRA}")

    return make
