"""Sampling, approximate answers and generated tables: exactness where promised, error bounds
where approximate, and the same rows whatever the partitioning."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketscope.operators import generate, sampling, sketches
from ticketscope.operators.numbering import number_rows
from ticketscope.sources.tables import read_support_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_support_tables(spark, str(data_root / "odd"))


@pytest.fixture(scope="module")
def tickets_pd(data_root):
    return pd.read_parquet(data_root / "odd" / "tickets.parquet")


def test_sample_closed_tickets_is_exact_distinct_and_partition_free(odd, tickets_pd):
    a = sorted(r.ticket_id for r in sampling.sample_closed_tickets(odd.tickets, 500, seed=7).collect())
    b = sorted(r.ticket_id for r in sampling.sample_closed_tickets(odd.tickets.repartition(13), 500, seed=7).collect())
    closed = set(tickets_pd[tickets_pd["status"] == "Closed"]["ticket_id"])
    assert len(a) == 500 and len(set(a)) == 500 and set(a) <= closed
    assert a == b
    c = sorted(r.ticket_id for r in sampling.sample_closed_tickets(odd.tickets, 500, seed=8).collect())
    assert a != c
    # Brute force: the 500 smallest draws over all distinct Closed tickets.
    closed_ids = odd.tickets.where(F.col("status") == "Closed").select("ticket_id").distinct()
    ranked = closed_ids.withColumn("d", sampling.integer_draw(7, "sample", "ticket_id")).orderBy("d", "ticket_id")
    assert a == sorted(r.ticket_id for r in ranked.limit(500).collect())
    with pytest.raises(sampling.NotEnoughRows):
        sampling.sample_closed_tickets(odd.tickets, len(closed) + 1, seed=7)


def test_number_rows_has_no_gaps_under_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    for parts in (1, 3, 17):
        got = number_rows(df.repartition(parts), [F.col("k").asc()], out="n", start=10).orderBy("n").collect()
        assert [r.n for r in got] == list(range(10, 5010))
        assert [r.k for r in got] == sorted(r.k for r in got)


def test_percentiles_within_rank_error(odd, tickets_pd):
    got = sketches.approx_resolution_percentiles(odd.tickets).toPandas()
    t = tickets_pd[(tickets_pd["status"] == "Closed") & tickets_pd["resolution_hours"].notna()]
    for row in got.itertuples(index=False):
        grp = t[t["priority"].isna()] if row.priority is None else t[t["priority"] == row.priority]
        vals = grp["resolution_hours"].to_numpy()
        assert row.closed_with_hours == len(vals)
        for q, v in [(0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)]:
            assert (vals < v).mean() <= q + 0.01 and (vals <= v).mean() >= q - 0.01


def test_distinct_customers_within_five_percent(odd, tickets_pd):
    got = sketches.approx_distinct_customers_by_month(odd.tickets).toPandas()
    t = tickets_pd.assign(month=pd.to_datetime(tickets_pd["created_date"]).dt.strftime("%Y-%m"))
    exact = t.groupby("month", dropna=False)["customer_id"].nunique()
    for row in got.itertuples(index=False):
        if row.month is None:
            continue
        assert abs(row.active_customers - exact[row.month]) <= 0.05 * exact[row.month]


def test_heavy_customers_reports_the_big_account(odd, tickets_pd):
    got = sketches.heavy_customers(odd.tickets, phi=0.01, eps=0.001).toPandas()
    t = tickets_pd[tickets_pd["customer_id"].notna()]
    share = t["customer_id"].value_counts() / len(t)
    assert set(share[share >= 0.01].index) <= set(got["customer_id"])
    assert not (set(got["customer_id"]) & set(share[share < 0.009].index))
    assert 1 in set(got["customer_id"])


def test_sampled_mean_covers_population_mean(odd, data_root):
    got = sampling.sampled_mean_estimate(odd.feedback, 0.1, seed=3).first()
    fb = pd.read_parquet(data_root / "odd" / "customer_feedback.parquet")
    pop = fb[fb["rating"].between(1, 5)]["rating"]
    assert got.population_rows == len(pop)
    assert abs(got.sample_rows - 0.1 * len(pop)) <= 5 * math.sqrt(len(pop) * 0.1)
    s = (got.ci_high - got.est_avg_csat) / 1.96 * math.sqrt(got.sample_rows)
    assert abs(pop.mean() - got.est_avg_csat) <= 4 * s / math.sqrt(got.sample_rows)


def test_copies_of_a_rating_are_drawn_independently(spark):
    one_key = spark.range(40_000).selectExpr("1L as feedback_id", "id as ticket_id", "4 as rating", "'' as comments")
    got = sampling.sampled_mean_estimate(one_key, 0.1, seed=3).first()
    assert got.population_rows == 40_000 and got.est_avg_csat == 4
    assert abs(got.sample_rows - 4000) <= 5 * math.sqrt(4000)
    assert sampling.sampled_mean_estimate(one_key.repartition(5), 0.1, seed=3).first() == got


def _share_ok(series: pd.Series, value, p: float) -> bool:
    n = len(series)
    return abs((series == value).mean() - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_generated_tables_follow_the_distributions(spark):
    customers = generate.generate_customers(spark, 2000, seed=5)
    a = customers.toPandas().sort_values("customer_id").reset_index(drop=True)
    b = generate.generate_customers(spark, 2000, seed=5).repartition(7).toPandas().sort_values(
        "customer_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    assert list(a["customer_id"]) == list(range(1, 2001))
    for v in generate.INDUSTRIES:
        assert _share_ok(a["industry"], v, 1 / 8)
    products = generate.generate_products(spark, 30).toPandas()
    assert products["product_name"].is_unique
    assert products["release_version"].str.match(r"^v[1-5]\.[0-9]$").all()
    engineers = generate.generate_engineers(spark, 50)
    tickets = generate.generate_tickets(spark, customers, generate.generate_products(spark, 20), engineers,
                                        rows=40_000, seed=5)
    t = tickets.toPandas()
    assert sorted(t["ticket_id"]) == list(range(1, 40_001))
    for status, share in generate.STATUS_SHARES:
        assert _share_ok(t["status"], status, share / 100)
    closed = t[t["status"] == "Closed"]
    assert _share_ok(closed["resolution_hours"] <= closed["sla_hours"], True, 0.7)
    assert (closed["resolution_hours"] <= 3 * closed["sla_hours"]).all()
    # Mean hours follow 0.95 * SLA + 0.5 at a mean SLA of 27 hours: 26.15.
    hours = closed["resolution_hours"]
    assert abs(hours.mean() - 26.15) <= 4 * hours.std() / math.sqrt(len(hours))
    assert t[t["status"] != "Closed"]["resolution_hours"].isna().all()
    days = (pd.to_datetime(closed["resolved_date"]) - pd.to_datetime(closed["created_date"])).dt.days
    assert (days == closed["resolution_hours"] // 24).all()
    fb = generate.generate_feedback(tickets, rows=8000, seed=5).toPandas()
    assert sorted(fb["feedback_id"]) == list(range(1, 8001)) and fb["ticket_id"].is_unique
    assert set(fb["ticket_id"]) <= set(closed["ticket_id"])
    for rating, w in zip(range(1, 6), generate.RATING_WEIGHTS):
        assert _share_ok(fb["rating"], rating, w / 100)
    assert abs(fb["rating"].mean() - 3.97) <= 4 * 1.1 / math.sqrt(8000)
    assert fb[fb["rating"] >= 4]["comments"].isin(generate.POSITIVE_COMMENTS).all()
