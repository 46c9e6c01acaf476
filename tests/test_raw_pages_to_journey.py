"""From raw pages through landing, silver and gold to the journey, on made-up pages with a known result."""

import glob
import json
import tempfile

from onramp import jobs
from onramp.sources.landing import read_table_version

RUN, AS_OF = "20250314T180010Z", "2025-03-14T18:00:10Z"


def _deal(deal_id, stage="ClosedWon", closed="2025-01-10T09:00:00Z"):
    return {"id": deal_id, "properties": {"dealname": f"Deal {deal_id}", "amount": "1200.5", "daily_routes": "12",
                                          "closedate": closed, "dealstage": stage}}


def _source(spark):
    root = tempfile.mkdtemp(prefix="source-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    deals = json.dumps({"results": [_deal("d1"), _deal("d2"), _deal("d3", stage="lost"), _deal("d4", closed="2020-01-01")]})
    write("crm_deal_pages", [(RUN, 0, None, deals), (RUN, 0, None, deals), (RUN, 1, None, '{"results": [')],
          "run string, page_no long, landed_at timestamp, body string")
    write("crm_deal_links", [("d1", RUN, [(7,)])], "deal_id string, run string, results array<struct<toObjectId: bigint>>")
    write("crm_companies", [(i, None, n, None, None, None, None, f"raw/crm/companies/dt=2025-03-14/hr=18/run={RUN}/a.json.gz")
                            for i, n in (("7", "Acme"), ("8", "Unused"))],
          "id string, company_url string, name string, domain string, current_software string, createdate string, "
          "hs_lastmodifieddate string, source_file string")
    pages = [
        ("companies", '{"data":[{"id":"c1","crm_id":"7","name":"Acme tracker","archived?":false},{"id":"c2","crm_id":"7","archived?":true}]}'),
        ("tasks", '[{"id":"t1","assigned_company_id":"c1","name":"Welcome email","creation_date":"2025-01-11T00:00:00Z",'
                  '"close_date":"2025-01-12T10:00:00Z","number":4},{"id":"t2","assigned_company_id":"c1","name":"Go-live \\ud83d",'
                  '"close_date":"2025-02-09T10:00:00Z"}]'),
        ("tasks", '[{"id":"t3"'),
    ]
    write("pm_pages", [(entity, RUN, i, None, body) for i, (entity, body) in enumerate(pages)],
          "entity string, run string, page_no long, landed_at timestamp, body string")
    return root


def test_raw_pages_reach_the_journey_and_a_rerun_changes_nothing(spark):
    root, base, store = _source(spark), tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        rows = {r["deal_id"]: r for r in jobs.journey_from_raw_pages(spark, root, AS_OF, base=base, store=store).collect()}
        assert sorted(rows) == ["d1", "d2"]
        linked, alone = rows["d1"], rows["d2"]
        assert (linked["customer_name"], linked["pm_company_id"], linked["deal_amount"], linked["daily_routes"]) == ("Acme tracker", "c1", 1200.5, 12)
        assert str(linked["welcome_email_date"]) == "2025-01-12 10:00:00"
        assert (linked["days_close_to_golive"], linked["days_golive_to_cs"]) == (30, None)
        assert (alone["crm_company_id"], alone["pm_company_id"], alone["golive_date"]) == (None, None, None)
    versions = glob.glob(f"{base}/raw/*/*/dt=*/hr=*/run={RUN}/v=*")
    assert sorted(v.split("/raw/")[1].split("/dt=")[0] for v in versions) == ["crm/companies", "crm/deals", "pm/companies_search", "pm/tasks_search"]
    loaded = {str(r["loaded_at"]) for t in ("silver_deals", "silver_tasks", "dim_customers", "fact_deals")
              for r in read_table_version(spark, store, t).select("loaded_at").collect()}
    assert loaded == {"2025-03-14 18:00:10"}
