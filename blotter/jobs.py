"""Named jobs over a folder of source tables.

Every job takes a SparkSession and the folder holding `crime_reports.parquet`,
`crime_reports_late.parquet` and `age_bands.parquet`, and returns a DataFrame. Jobs that write
put their output in a fresh folder under the session's shared checkpoint folder. The analyses
read a warehouse built from the folder once per Spark session (see `warehouse_for`).
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.operators.lookups import row_counts
from blotter.plans import dimensions as dims
from blotter.plans import (armed, cases, corrections, demand, hotspots, profiling, quality, recovery,
                           repeats, reports, risk, seasons, sketches, volatility)
from blotter.plans.fact import build_fact
from blotter.plans.warehouse import (Star, added_by_load, build_crime_warehouse as build,
                                     load_delivery, read_star)
from blotter.session import new_run_dir, shared_dir
from blotter.sinks.export import export_tables, flatten_star, write_copy
from blotter.sinks.tables import BATCH, clustered_fact_writer, curve_fact_writer, read_table, table_path
from blotter.sources.raw import read_age_bands, read_raw, table_in
from blotter.streaming import facts as stream_facts
from blotter.streaming import ingest as stream_ingest
from blotter.streaming import monthly as stream_monthly
from blotter.streaming.sources import bytes_per_batch

REPORTS, LATE, BANDS = "crime_reports", "crime_reports_late", "age_bands"


def raw_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crime_reports delivery of a folder of tables."""
    return read_raw(spark, table_in(source_dir, REPORTS))


def late_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crime_reports_late delivery of a folder of tables."""
    return read_raw(spark, table_in(source_dir, LATE))


def age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """The age_bands table of a folder of tables."""
    return read_age_bands(spark, table_in(source_dir, BANDS))


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Changes when a source file is added, removed or replaced. Only the file listing is read."""
    files = spark.read.format("binaryFile").load([table_in(source_dir, t) for t in (REPORTS, BANDS)])
    listing = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return hashlib.sha1(repr((source_dir, *listing.first())).encode()).hexdigest()[:16]


def warehouse_for(spark: SparkSession, source_dir: str) -> Star:
    """The star built from `source_dir`, built on first use in this Spark session."""
    return read_star(spark, warehouse_folder(spark, source_dir))


def warehouse_folder(spark: SparkSession, source_dir: str) -> str:
    """Where the shared warehouse of `source_dir` is stored, after building it if need be.

    The build is deterministic, so analyses can share one. It lives under the application's shared
    folder, in a folder of its own for each state of the source files; results already handed out
    stay readable when a source changes. The session's runtime config records finished builds. Jobs
    running in parallel threads wait for one build.
    """
    with _BUILD_LOCK:
        state = _fingerprint(spark, source_dir)
        target = f"{shared_dir(spark).rstrip('/')}/warehouse-{state}"
        if spark.conf.get(f"blotter.warehouse.{state}", None) != target:
            build(raw_reports(spark, source_dir), age_bands(spark, source_dir), target)
            spark.conf.set(f"blotter.warehouse.{state}", target)
        return target


_BUILD_LOCK = threading.Lock()


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return volatility.monthly_division_counts(warehouse_for(spark, source_dir))


# ------------------------------------------------------------------ build and load

def build_crime_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh folder, with its load checks; returns the fact as written."""
    star, _ = quality.full_refresh(raw_reports(spark, source_dir), age_bands(spark, source_dir),
                                   new_run_dir(spark, "warehouse"))
    return star["fact_crime"]


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: each valid occurrence date seen, keyed in date order."""
    return dims.build_dim_date(raw_reports(spark, source_dir))


def build_dim_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area dimension: each distinct (area, area_name, rpt_dist_no) with an area."""
    return dims.build_dim_area(raw_reports(spark, source_dir))


def build_dim_crime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offence dimension: each code with its most frequent text, plus unknown (-1)."""
    return dims.build_dim_crime(raw_reports(spark, source_dir))


def build_dim_premis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premises dimension: each code with its most frequent text, plus unknown (-1)."""
    return dims.build_dim_premis(raw_reports(spark, source_dir))


def build_dim_weapon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weapon dimension: each code with its most frequent text, plus unknown (-1)."""
    return dims.build_dim_weapon(raw_reports(spark, source_dir))


def build_dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status dimension: each normalised code with its most frequent text, plus UNK."""
    return dims.build_dim_status(raw_reports(spark, source_dir))


def build_dim_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-group dimension: the bands in age order, plus the unknown band."""
    return dims.build_dim_age_group(age_bands(spark, source_dir))


def build_fact_crime(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact resolved against the stored dimensions of the shared warehouse."""
    star = warehouse_for(spark, source_dir)
    return build_fact(raw_reports(spark, source_dir),
                      {t: star[t] for t in S.DIMENSIONS})


def ingest_raw_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both deliveries in a fresh raw history; returns its distinct record versions."""
    return stream_ingest.ingest_deliveries(
        {REPORTS: raw_reports(spark, source_dir), LATE: late_reports(spark, source_dir)},
        new_run_dir(spark, "raw-history"))


def quarantine_unparseable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the reports with an unreadable date to a quarantine table; returns it."""
    path = new_run_dir(spark, "quarantine") + "/unparseable_dates"
    write_copy(profiling.quarantine_unparseable_dates(raw_reports(spark, source_dir)), path,
               "parquet")
    return spark.read.parquet(path)


def _built_and_loaded(spark: SparkSession, source_dir: str) -> tuple[str, Star]:
    target = new_run_dir(spark, "warehouse")
    build(raw_reports(spark, source_dir), age_bands(spark, source_dir), target)
    return target, load_delivery(late_reports(spark, source_dir), target, "late")


def incremental_load_late_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build from crime_reports, load crime_reports_late insert-if-absent; returns the fact."""
    return _built_and_loaded(spark, source_dir)[1]["fact_crime"]


def repeat_load_adds_nothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per table before and after loading crime_reports_late a second time."""
    target, star = _built_and_loaded(spark, source_dir)
    before = row_counts(star)
    after = row_counts(load_delivery(late_reports(spark, source_dir), target, "late-again"))
    rows = [(t, before[t], after[t], after[t] - before[t]) for t in S.STAR_SCHEMAS]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint")


def _natural_key_text(table: str) -> F.Column:
    if table == "dim_date":
        return F.date_format("date_occ", "yyyy-MM-dd")
    if table == "dim_area":
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                  for c in dims.AREA_COLS])
    return F.col(dims.CODED[table].code).cast("string")


def new_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The members the late delivery added, with their keys and texts."""
    target, _ = _built_and_loaded(spark, source_dir)
    added = added_by_load(spark, target, "late")
    parts = []
    for table in ["dim_date", "dim_area", *dims.CODED]:
        desc = F.col(dims.CODED[table].desc) if table in dims.CODED else F.lit(None)
        parts.append(added[table].select(
            F.lit(table).alias("dimension"), _natural_key_text(table).alias("natural_key"),
            F.col(S.SURROGATE_KEY[table]).alias("member_key"),
            desc.cast("string").alias("description")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_fact_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact laid out by date_key with bloom-filtered keys; returns it read back."""
    path = new_run_dir(spark, "fact-clustered")
    clustered_fact_writer(warehouse_for(spark, source_dir)["fact_crime"]).parquet(path)
    return spark.read.schema(S.FACT_CRIME).parquet(path)


def write_fact_on_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact so that ranges of dates or of areas skip files; returns it read back."""
    path = new_run_dir(spark, "fact-on-curve")
    curve_fact_writer(warehouse_for(spark, source_dir)["fact_crime"]).parquet(path)
    return spark.read.schema(S.FACT_CRIME).parquet(path)


def export_star_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flattened star as Parquet and as CSV with a header; returns the Parquet copy."""
    folder = new_run_dir(spark, "export-flat")
    flat = flatten_star(warehouse_for(spark, source_dir))
    write_copy(flat, f"{folder}/parquet", "parquet")
    write_copy(flat, f"{folder}/csv", "csv")
    return spark.read.parquet(f"{folder}/parquet")


def replace_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the eight tables (registered in namespace `crime_warehouse`); returns
    each table's row count after the write."""
    star = build(raw_reports(spark, source_dir), age_bands(spark, source_dir),
                 new_run_dir(spark, "warehouse"), namespace="crime_warehouse")
    counts = row_counts(star)
    return spark.createDataFrame([(t, counts[t]) for t in S.STAR_SCHEMAS],
                                 "table_name string, rows bigint")


def conform_to_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column name, position and type of every stored table, as its files have them."""
    folder = warehouse_folder(spark, source_dir)
    stored = {t: spark.read.parquet(table_path(folder, t)).drop(BATCH).schema for t in S.STAR_SCHEMAS}
    rows = [(t, i + 1, f.name, f.dataType.simpleString())
            for t in S.STAR_SCHEMAS for i, f in enumerate(stored[t].fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def export_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each table as Parquet and CSV to its own folder; rows written per table/format."""
    return export_tables(spark, warehouse_for(spark, source_dir), new_run_dir(spark, "export"))


# ------------------------------------------------------------------ checks

def validate_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, NULL foreign keys and unknown-age facts of the built star."""
    return quality.validate_warehouse_load(raw_reports(spark, source_dir),
                                           warehouse_for(spark, source_dir))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows against fact rows; the gap is the repeated report numbers."""
    return quality.reconcile_row_counts(raw_reports(spark, source_dir),
                                        warehouse_for(spark, source_dir)["fact_crime"])


def audit_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a NULL key, per foreign key, in one pass."""
    return quality.audit_null_keys(warehouse_for(spark, source_dir)["fact_crime"])


def count_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts pointing at each dimension's unknown member."""
    return quality.count_unknown_members(warehouse_for(spark, source_dir))


def check_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL fact keys that match no dimension row, per key."""
    return quality.check_referential_integrity(warehouse_for(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values and NULLs in every primary and natural key."""
    return quality.check_unique_keys(warehouse_for(spark, source_dir))


# ------------------------------------------------------------------ raw profiles

def repeated_report_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report numbers delivered more than once, with versions and landing times."""
    return profiling.repeated_report_ids(raw_reports(spark, source_dir))


def dedupe_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest-landed raw version of each report number, all columns."""
    return profiling.dedupe_reports(raw_reports(spark, source_dir))


def description_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code: how many texts it carries and which one the dimension keeps."""
    return profiling.description_conflicts(raw_reports(spark, source_dir))


def parse_occurrence_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw date value with its parsed date, parts and validity."""
    return profiling.parse_occurrence_dates(raw_reports(spark, source_dir))


def normalize_status_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw status spelling with its normalised code and status key."""
    raw = raw_reports(spark, source_dir)
    return profiling.normalize_status_codes(raw, dims.build_dim_status(raw))


def assign_age_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw victim age with the band it falls in."""
    return profiling.assign_age_groups(raw_reports(spark, source_dir),
                                       dims.build_dim_age_group(age_bands(spark, source_dir)))


def approx_reports_from_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reports per division and year over both deliveries, from sketches per load."""
    target = new_run_dir(spark, "sketches")
    sketches.store_sketches(raw_reports(spark, source_dir), target, REPORTS)
    sketches.store_sketches(late_reports(spark, source_dir), target, LATE)
    return sketches.distinct_reports(spark, target)


def description_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each description with the usual spelling of the same words under its code."""
    return profiling.description_spellings(raw_reports(spark, source_dir))


def recover_missing_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing codes found from descriptions; also writes a fact that uses them."""
    raw, star = raw_reports(spark, source_dir), warehouse_for(spark, source_dir)
    run = new_run_dir(spark, "recovered")
    write_copy(recovery.recover_missing_codes(raw, star), f"{run}/codes", "parquet")
    recovered = spark.read.parquet(f"{run}/codes")
    recovery.write_recovered_fact(raw, star, recovered, f"{run}/fact_crime")
    return recovered


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, blank texts and invalid values per raw column, in one pass."""
    return profiling.raw_column_profile(raw_reports(spark, source_dir))


def approx_reports_by_division_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reports per division and year from raw rows."""
    return profiling.approx_reports_by_division_year(raw_reports(spark, source_dir))


# ------------------------------------------------------------------ volatility

def monthly_division_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per division and calendar month."""
    return _monthly(spark, source_dir)


def division_volatility(spark: SparkSession, source_dir: str,
                        min_incidents: int | None = None) -> DataFrame:
    """Divisions ranked by the coefficient of variation of monthly counts."""
    return volatility.division_volatility(_monthly(spark, source_dir), min_incidents)


def division_volatility_zero_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division volatility with months without incidents as zero."""
    return volatility.division_volatility_zero_filled(_monthly(spark, source_dir))


def division_volatility_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division volatility within each calendar year, ranked per year."""
    return volatility.division_volatility_by_year(_monthly(spark, source_dir))


def division_seasonality_month_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dispersion of each division's month-of-year totals."""
    return volatility.division_seasonality_month_of_year(_monthly(spark, source_dir))


def capacity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division mean minus the month's incidents (positive: overstaffed)."""
    return volatility.capacity_gap(_monthly(spark, source_dir))


def citywide_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per month over all divisions."""
    return volatility.citywide_demand(_monthly(spark, source_dir))


def seasonal_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's citywide demand over the average month."""
    return volatility.seasonal_baseline(_monthly(spark, source_dir))


def normalized_division_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volatility of counts divided by the division's own mean."""
    return volatility.normalized_division_volatility(_monthly(spark, source_dir))


def baseline_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division's normalised month minus the citywide baseline."""
    return volatility.baseline_deviation(_monthly(spark, source_dir))


def volatility_dashboard(spark: SparkSession, source_dir: str,
                         min_incidents: int | None = None) -> DataFrame:
    """Per division and month: incidents, gap, demand, volatility and rank."""
    return volatility.volatility_dashboard(_monthly(spark, source_dir), min_incidents)


def localized_instability_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division volatility against the citywide baseline's own."""
    return volatility.localized_instability_ranking(_monthly(spark, source_dir))


def division_month_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per division in each calendar month, years pooled."""
    return volatility.month_matrix(_monthly(spark, source_dir))


def seasonal_demand_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each division's monthly incidents as trend, season and remainder, ranked by the remainder."""
    return seasons.seasonal_demand_split(_monthly(spark, source_dir))


def demand_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months in which a division moved to a lastingly higher or lower level than the city."""
    return seasons.demand_level_shifts(_monthly(spark, source_dir))


def late_report_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts per division before and after loading the late delivery."""
    target, after = _built_and_loaded(spark, source_dir)
    before = {t: read_table(spark, target, t, exclude_batch="late") for t in S.STAR_SCHEMAS}
    return volatility.late_report_impact(volatility.monthly_division_counts(before),
                                         volatility.monthly_division_counts(after))


# ------------------------------------------------------------------ weapon risk

def weapon_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both weapon-involvement flags of every weapon member."""
    return risk.weapon_flags(dims.build_dim_weapon(raw_reports(spark, source_dir)))


def weapon_risk_by_premise(spark: SparkSession, source_dir: str, rule: str = "description",
                           min_incidents: int | None = 1000) -> DataFrame:
    """Weapon rate per premises type above `min_incidents`."""
    return risk.weapon_risk_by_premise(warehouse_for(spark, source_dir), rule, min_incidents)


def weapon_risk_by_premise_code_rule(spark: SparkSession, source_dir: str,
                                     min_incidents: int | None = 2000) -> DataFrame:
    """Weapon rate per premises type above `min_incidents`, by weapon code."""
    return risk.weapon_risk_by_premise(warehouse_for(spark, source_dir), "code", min_incidents)


def weapon_risk_by_premise_division(spark: SparkSession, source_dir: str, rule: str = "code",
                                    min_premise: int | None = 2000,
                                    min_division: int | None = 45000) -> DataFrame:
    """Weapon rate per premises type and division under both thresholds."""
    return risk.weapon_risk_by_premise_division(warehouse_for(spark, source_dir), rule, min_premise,
                                                min_division)


def weapon_risk_by_division(spark: SparkSession, source_dir: str, rule: str = "description",
                            min_division: int | None = 45000) -> DataFrame:
    """Incidents and weapon rate per division above `min_division` incidents."""
    return risk.weapon_risk_by_division(warehouse_for(spark, source_dir), rule, min_division)


def weapon_risk_spread(spark: SparkSession, source_dir: str, rule: str = "code",
                       min_premise: int | None = 2000,
                       min_division: int | None = 45000) -> DataFrame:
    """Lowest and highest division weapon rate per premises type."""
    return risk.weapon_risk_spread(weapon_risk_by_premise_division(
        spark, source_dir, rule, min_premise, min_division))


def weapon_risk_matrix(spark: SparkSession, source_dir: str, rule: str = "code",
                       min_premise: int | None = 2000,
                       min_division: int | None = 45000) -> DataFrame:
    """Premises types by divisions, weapon rate in each cell."""
    return risk.weapon_risk_matrix(weapon_risk_by_premise_division(
        spark, source_dir, rule, min_premise, min_division))


def weapon_risk_analysis(spark: SparkSession, source_dir: str, min_premise: int | None = 2000,
                         min_division: int | None = 45000) -> DataFrame:
    """Local weapon rate beside the premises' and division's overall rates."""
    return risk.weapon_risk_analysis(warehouse_for(spark, source_dir), min_premise, min_division)


def premises_volume_vs_risk(spark: SparkSession, source_dir: str, rule: str = "description",
                            min_incidents: int | None = 1000) -> DataFrame:
    """Busy places against risky ones: volume and weapon-rate ranks."""
    return risk.premises_volume_vs_risk(warehouse_for(spark, source_dir), rule, min_incidents)


def premises_risk_estimates(spark: SparkSession, source_dir: str, rule: str = "description") -> DataFrame:
    """Weapon rate of every premises type with its uncertainty, however few incidents it has."""
    return risk.premises_risk_estimates(warehouse_for(spark, source_dir), rule)


def high_volume_premises(spark: SparkSession, source_dir: str,
                         min_incidents: int = 1000) -> DataFrame:
    """Premises types with more than `min_incidents` incidents."""
    return risk.high_volume_premises(warehouse_for(spark, source_dir), min_incidents)


def top_risky_premises(spark: SparkSession, source_dir: str, k: int = 10,
                       rule: str = "description", min_incidents: int = 1000) -> DataFrame:
    """The `k` premises types with the highest weapon rate (ties included)."""
    return risk.top_risky_premises(warehouse_for(spark, source_dir), k, rule, min_incidents)


# ------------------------------------------------------------------ reports

def crime_trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per calendar month."""
    return reports.crime_trend_by_month(warehouse_for(spark, source_dir))


def crime_trend_by_offence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per calendar month and offence."""
    return reports.crime_trend_by_offence(warehouse_for(spark, source_dir))


def area_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents, share and rank per division."""
    return reports.area_comparison(warehouse_for(spark, source_dir))


def district_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents per reporting district and its share of the division."""
    return reports.district_comparison(warehouse_for(spark, source_dir))


def weapon_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents and share per weapon, unknown included."""
    return reports.weapon_usage(warehouse_for(spark, source_dir))


def demographic_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents and share per age group, sex and descent."""
    return reports.demographic_distribution(warehouse_for(spark, source_dir))


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents, observed days and incidents per day, weekend against weekday."""
    return reports.weekend_vs_weekday(warehouse_for(spark, source_dir))


def premises_volume_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premises types ranked by incidents, with their share."""
    return reports.premises_volume_ranking(warehouse_for(spark, source_dir))


def offence_volume_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offences ranked by incidents, with their share."""
    return reports.offence_volume_ranking(warehouse_for(spark, source_dir))


def incident_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents by year, division, offence and age group with every subtotal."""
    return reports.incident_cube(warehouse_for(spark, source_dir))


def crime_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's offences in the latest weeks and the year so far against the periods before."""
    return reports.crime_period_comparison(warehouse_for(spark, source_dir))


def near_repeat_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offences for which an incident makes another nearby soon after more likely."""
    return repeats.near_repeat_risk(warehouse_for(spark, source_dir))


def shift_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average incidents per division, weekday and hour of the day."""
    return demand.shift_demand_profile(warehouse_for(spark, source_dir))


def plan_patrol_shifts(spark: SparkSession, source_dir: str, crews: int = 2000) -> DataFrame:
    """A fixed number of weekly crews shared out so that the busiest has as little to do as possible."""
    return demand.plan_patrol_shifts(warehouse_for(spark, source_dir), crews)


def forecast_division_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected incidents per division for the latest six months and the six to come."""
    return demand.forecast_division_demand(_monthly(spark, source_dir))


def location_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map cells ranked by how much incidents cluster in and around them."""
    return hotspots.location_hotspots(warehouse_for(spark, source_dir))


# ------------------------------------------------------------------ cases

def case_outcomes_by_offence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest case statuses per offence over both deliveries, with their shares."""
    return cases.case_outcomes_by_offence(
        raw_reports(spark, source_dir).unionByName(late_reports(spark, source_dir)))


def case_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the statuses of crime_reports, add those of the late delivery; returns the periods."""
    target = new_run_dir(spark, "cases")
    cases.load_statuses(raw_reports(spark, source_dir), target, REPORTS)
    cases.load_statuses(late_reports(spark, source_dir), target, LATE)
    return cases.case_status_history(spark, target)


def apply_report_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and load both deliveries, bring the fact up to the newest versions; returns the change log."""
    target, _ = _built_and_loaded(spark, source_dir)
    corrections.apply_corrections(
        raw_reports(spark, source_dir).unionByName(late_reports(spark, source_dir)), target, "corrections")
    return read_table(spark, target, corrections.CHANGES, schema=corrections.CHANGES_SCHEMA)


def predict_weapon_involvement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that a weapon is involved, for each report that the late delivery adds."""
    return armed.predict_weapon_involvement(raw_reports(spark, source_dir),
                                            late_reports(spark, source_dir))


# ------------------------------------------------------------------ streams

def _stream_paths(source_dir: str) -> list[str]:
    # One glob over both deliveries; files are taken in landing order, crime_reports first.
    return [f"{source_dir.rstrip('/')}/{{{REPORTS},{LATE}}}.parquet"]


def _batch_size(spark: SparkSession, source_dir: str) -> int:
    return bytes_per_batch(spark, _stream_paths(source_dir))


def stream_raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both deliveries (in a few micro-batches) into a raw history; returns it."""
    run = new_run_dir(spark, "stream-ingest")
    q = stream_ingest.start_raw_ingest(spark, _stream_paths(source_dir), f"{run}/tables",
                                       f"{run}/checkpoint", max_bytes_per_trigger=_batch_size(spark, source_dir))
    q.awaitTermination()
    return stream_ingest.read_history(spark, f"{run}/tables")


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both deliveries into a star; returns each fact row's natural keys and origin."""
    run = new_run_dir(spark, "stream-facts")
    q = stream_facts.start_fact_load(spark, _stream_paths(source_dir), age_bands(spark, source_dir),
                                     f"{run}/tables", f"{run}/checkpoint",
                                     max_bytes_per_trigger=_batch_size(spark, source_dir))
    q.awaitTermination()
    return stream_facts.read_arrivals(spark, f"{run}/tables")


def stream_monthly_division_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream both deliveries into monthly counts per division; returns the final counts."""
    run = new_run_dir(spark, "stream-monthly")
    q = stream_monthly.start_monthly_counts(spark, _stream_paths(source_dir), f"{run}/tables",
                                            f"{run}/checkpoint", max_bytes_per_trigger=_batch_size(spark, source_dir))
    q.awaitTermination()
    return stream_monthly.current_counts(spark, f"{run}/tables")
