"""Physical-plan properties: pruning and pushdown reach the scan, no Python evaluation, no
nested-loop or cartesian joins, and partial aggregation before every aggregate shuffle."""

import contextlib
import io
import random
from collections import Counter
from itertools import combinations

import pytest

from rivulet.plans import hero_jobs, message_jobs, people_jobs, purchase_jobs, text_jobs, weather_jobs

BATCH_JOBS = [
    (text_jobs, "word_count_space_split"), (text_jobs, "word_frequency_ranked"), (text_jobs, "top_words_20"),
    (purchase_jobs, "customer_spend_ranking"), (purchase_jobs, "customer_product_lists"),
    (purchase_jobs, "purchase_buyer_pairs"), (purchase_jobs, "purchase_buyer_cogroup"),
    (purchase_jobs, "purchases_without_buyer"), (people_jobs, "people_accounts_full"),
    (people_jobs, "people_accounts_left"), (people_jobs, "people_without_account"), (people_jobs, "salary_impute_mean"),
    (people_jobs, "sql_people_occupations"), (weather_jobs, "city_min_fahrenheit"), (hero_jobs, "hero_degree_ranking"),
    (message_jobs, "pos_hourly_product_totals"), (message_jobs, "campaign_click_through"),
    (message_jobs, "duplicate_payload_report"), (message_jobs, "pos_amount_quantiles_approx"),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,job", BATCH_JOBS, ids=[j for _, j in BATCH_JOBS])
def test_no_python_or_nested_loops(spark, sf001, module, job):
    plan = _plan(getattr(module, job)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_column_pruning_reaches_scan(spark, sf001):
    plan = _plan(text_jobs.word_count_space_split(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(purchase_jobs.customer_spend_ranking(spark, sf001))
    assert "ReadSchema: struct<customer_name:string,price:int>" in plan


def test_filters_reach_scan(spark, sf001):
    plan = _plan(people_jobs.people_drop_null_salary(spark, sf001))
    assert "PushedFilters: [IsNotNull(salary)]" in plan
    df = people_jobs._people(spark, sf001)
    from rivulet.operators.cleaning import filter_range

    plan = _plan(filter_range(df, "compensation", 70000, 100000))
    assert "GreaterThanOrEqual(compensation,70000)" in plan and "LessThanOrEqual(compensation,100000)" in plan


def test_aggregates_combine_before_shuffle(spark, sf001):
    plan = _plan(purchase_jobs.customer_spend_ranking(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_payload_parsed_once(spark, sf001):
    plan = _plan(message_jobs.pos_hourly_product_totals(spark, sf001))
    assert plan.count("from_json(") == 1


def test_python_naming_runs_on_aggregated_rows(spark, sf001):
    plan = _plan(people_jobs.occupation_counts_udf(spark, sf001))
    physical = plan.split("\n\n")[0]
    assert physical.index("ArrowEvalPython") < physical.index("HashAggregate")
    assert "BatchEvalPython" not in plan


def test_product_pairs_are_not_shuffled_to_look_up_few_buyer_counts(spark, scratch):
    """Made-up purchases with rows that repeat and rows without a name or a product."""
    rnd = random.Random(8)
    rows = [(f"customer {rnd.randrange(400)}", rnd.randrange(500), 1) for _ in range(4_000)]
    rows += rows[:300] + [(None, 1, 1), (None, 2, 1), ("customer 1", None, 1)]
    spark.createDataFrame(rows, "customer_name string, product_id int, price int").write.parquet(f"{scratch}/purchases.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "30000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pairs = purchase_jobs.products_bought_together(spark, scratch)
        got = {(r["product_a"], r["product_b"]): (r["customers"], round(r["overlap"], 9)) for r in pairs.collect()}
        plan = _plan(pairs).split("== Initial Plan ==")[0]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    bought = {(name, product) for name, product, _ in rows if name is not None and product is not None}
    buyers = Counter(product for _, product in bought)
    baskets = {}
    for name, product in bought:
        baskets.setdefault(name, []).append(product)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    assert got == {(a, b): (n, round(n / (buyers[a] + buyers[b] - n), 9)) for (a, b), n in both.items()}
    assert plan.count("BroadcastHashJoin") == 2
