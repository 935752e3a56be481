"""Reading raw deliveries and reference tables."""
