"""Queries without reference SQL, checked against their laws or a brute-force computation."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from support import data_dir
from tillroll import jobs
from tillroll.operators.itemsets import grow_itemsets
from tillroll.plans.measures import with_invoice_country
from tillroll.plans.models import valid_sales
from tillroll.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def small(spark):
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def medium(spark):
    return data_dir("sf0.01")


def test_approx_distinct_customers_within_five_percent(spark, medium):
    approx = {r["sales_date"]: r["approx_customers"] for r in jobs.approx_distinct_customers_daily(spark, medium).collect()}
    exact = {
        r["sales_date"]: r["n"]
        for r in jobs.sales_models(spark, medium)
        .valid_sales.groupBy("sales_date")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_approx_quantiles_within_rank_tolerance(spark, medium):
    m = jobs.sales_models(spark, medium)
    amounts = (
        m.valid_sales.groupBy("invoice_no")
        .agg(F.sum("line_amount").alias("amount"))
        .where(F.col("amount").isNotNull())
        .join(m.dim_invoice.select("invoice_no", "country"), "invoice_no", "left")
        .collect()
    )
    per_country = defaultdict(list)
    for r in amounts:
        per_country[r["country"]].append(float(r["amount"]))
    result = {r["country"]: r for r in jobs.approx_invoice_amount_quantiles(spark, medium).collect()}
    assert result.keys() == per_country.keys()
    for country, values in per_country.items():
        values.sort()
        n = len(values)
        assert result[country]["invoices"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = result[country][col]
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, (country, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (country, col)


def test_heavy_hitters_guarantees(spark, medium):
    lines = jobs.sales_models(spark, medium).valid_sales.select("stock_code").collect()
    counts = Counter(r["stock_code"] for r in lines)
    total = sum(counts.values())
    reported = {r["stock_code"]: r for r in jobs.approx_top_products(spark, medium).collect()}
    for code, c in counts.items():
        if c >= 0.005 * total:
            assert code in reported, code
        if c < 0.004 * total:
            assert code not in reported, code
    for code, r in reported.items():
        assert abs(r["est_lines"] - counts[code]) <= 0.001 * total
        assert r["share"] == pytest.approx(r["est_lines"] / total)


def test_stratified_sample_law_and_determinism(spark, medium):
    sample = jobs.stratified_line_sample(spark, medium)
    first = sorted(map(tuple, sample.collect()), key=str)
    again = sorted(map(tuple, jobs.stratified_line_sample(spark, medium).collect()), key=str)
    assert first == again
    m = jobs.sales_models(spark, medium)
    sizes = Counter(r["country"] for r in with_invoice_country(m.fact_sales_star, m.dim_invoice).select("country").collect())
    got = Counter(r[-1] for r in first)
    for country, n in sizes.items():
        assert abs(got.get(country, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 1, country


def _made_up_baskets(spark):
    """Sixty small baskets over twelve invented product codes, with a few planted combinations."""
    import random

    rng = random.Random(3)
    products = [f"P{i:02d}" for i in range(12)]
    rows = []
    for i in range(60):
        items = set(rng.sample(products, rng.randint(1, 5)))
        if i % 3 == 0:
            items |= {"P01", "P02"}
        if i % 5 == 0:
            items |= {"P01", "P02", "P03"}
        rows.append((f"INV{i}", sorted(items)))
    return spark.createDataFrame(rows, "invoice_no string, items array<string>")


def _brute_force_itemsets(basket_sets, threshold):
    found = {}
    level = {frozenset([i]) for b in basket_sets for i in b}
    while level:
        counted = {s: sum(1 for b in basket_sets if s <= b) for s in level}
        frequent = {s: c for s, c in counted.items() if c >= threshold}
        found.update(frequent)
        keys = list(frequent)
        level = {a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1}
    return found


def test_itemsets_are_counted_across_tasks_and_batches(spark):
    basket_df = _made_up_baskets(spark)
    expected = _brute_force_itemsets([frozenset(r["items"]) for r in basket_df.collect()], 4)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 7)
    try:
        got = [(frozenset(r["items"]), r["freq"]) for r in grow_itemsets(basket_df.repartition(3), "items", 4).collect()]
    finally:
        spark.conf.set(batch, before)
    assert len(got) == len(expected) and dict(got) == expected


def test_registered_itemsets_are_closed_under_subsets(spark, medium):
    found = {frozenset(r["items"]): r["invoices"] for r in jobs.frequent_itemsets(spark, medium).collect()}
    assert found
    for s, n in found.items():
        for k in range(1, len(s)):
            for sub in itertools.combinations(sorted(s), k):
                assert found[frozenset(sub)] >= n


def test_affinity_groups_match_union_find(spark, small):
    pairs = [(r["item_a"], r["item_b"]) for r in jobs.basket_pair_counts(spark, small).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in members.values() for n in g}
    got = {r["stock_code"]: (r["group_id"], r["group_size"]) for r in jobs.product_affinity_groups(spark, small).collect()}
    assert got == expected


def test_segments_cover_every_customer(spark, small):
    seg = jobs.customer_segments_kmeans(spark, small).collect()
    customers = jobs.kpi_customer(spark, small).select("customer_id").collect()
    assert sorted(r["customer_id"] for r in seg) == sorted(r["customer_id"] for r in customers)
    assert {r["segment"] for r in seg} <= {0, 1, 2, 3}


def test_forecast_shape(spark, small):
    rows = jobs.weekly_demand_forecast(spark, small).collect()
    per_code = Counter(r["stock_code"] for r in rows)
    assert rows and set(per_code.values()) == {4}
    assert all(r["forecast_units"] >= 0 for r in rows)
    assert {r["horizon"] for r in rows} == {1, 2, 3, 4}


def test_lifetime_value_shape(spark, small):
    rows = jobs.customer_lifetime_value(spark, small).collect()
    assert rows and all(r["predicted_revenue_12m"] >= 0 for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)


def test_recommendations_shape(spark, small):
    rows = jobs.product_recommendations(spark, small).collect()
    per_customer = defaultdict(list)
    for r in rows:
        per_customer[r["customer_id"]].append(r)
    assert per_customer
    for recs in per_customer.values():
        assert sorted(r["rank"] for r in recs) == list(range(1, len(recs) + 1))
        assert len(recs) <= 10 and len({r["stock_code"] for r in recs}) == len(recs)


@pytest.fixture(scope="module")
def history(spark, medium):
    """Stored star lines and products, from which tests hold back the latest part."""
    ensure_checkpoint_dir(spark)
    models = jobs.sales_models(spark, medium)
    return models.fact_sales_star.checkpoint(), models.dim_products.checkpoint()
