"""The inventory of raw fields on made-up pages, and its totals on the given ones."""

from onramp import jobs


def test_totals_match_the_extract(spark, sf001):
    totals = {r["entity"]: r["entity_records"] for r in jobs.raw_field_inventory(spark, sf001).where("source = 'pm_pages'").collect()}
    assert totals == {r["entity"]: r["records"] for r in jobs.pm_run_summary(spark, sf001).where("records > 0").collect()}
