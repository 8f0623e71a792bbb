import datetime as dt
import logging

from oracle_compare import duckdb_over
from promoledger.plans import jobs
from promoledger.sources.tables import Sources

D = dt.date


def cell_values(df):
    return {(r["sheet_name"], r["row_day"], r["block"], r["header"]): r["cell_value"] for r in df.collect()}


def test_signup_counts_written_by_column(spark, sf001, caplog):
    folder, q = sf001, jobs.upsert_columns_job
    before = cell_values(Sources(spark, folder).report_cells)
    with caplog.at_level(logging.WARNING):
        after = cell_values(q(spark, folder))
    assert "vip" in caplog.text
    changed = {k for k in set(before) | set(after) if before.get(k, "x") != after.get(k, "x")}
    assert changed and all(k[0] == "coupon_spend" and k[3] == "basic" for k in changed)
    for day in (D(2024, 7, 1), D(2024, 7, 4)):
        assert ("coupon_spend", day, None, "basic") in after
        assert ("coupon_spend", day, None, "premium") not in after
    con = duckdb_over(folder)
    per_day = dict(
        con.execute(
            "SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE), COUNT(*) FROM users "
            "WHERE created_at >= TIMESTAMP '2024-06-24 15:00:00' AND created_at < TIMESTAMP '2024-07-04 15:00:00' GROUP BY 1"
        ).fetchall()
    )
    for i in range(10):
        day = D(2024, 6, 25) + dt.timedelta(days=i)
        assert after[("coupon_spend", day, None, "basic")] == float(per_day.get(day, 0))
