"""Check approximate, ML and non-SQL queries against exact results and brute-force references.

Model accuracy is measured only on the sample dataset, as the edge-case rows carry no signal.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import components_of, edit_distance
from tests.builders import sale, write_tables
from tests.comparison import assert_same_rows, fetch_sql_rows
from tillwright.functions.labels import CATEGORY_SPELLINGS
from tillwright.operators import sketches
from tillwright.queries import cleaning, investigations, kpis, predictions, profiling
from tillwright.queries import common_sql as sql


def fetch_exact_rows(data_dir, statement):
    return fetch_sql_rows(data_dir, sql.WITH_TABLES + statement)


def assert_close_counts(estimated_df, exact_rows):
    """Assert that rows match, allowing the count in the last column to differ by 5% or by 2."""
    estimates = {tuple(key): count for *key, count in estimated_df.collect()}
    counts = {tuple(key): count for *key, count in exact_rows}
    assert estimates.keys() == counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2 * bool(count), 0.05 * count)
        for key, count in counts.items()
    )


def test_approx_distinct_profile(spark, data_dir):
    statement = f"""SELECT table_name, column_name, row_count, unique_count
        FROM ({profiling.COLUMN_PROFILE_SQL})"""
    assert_close_counts(
        profiling.approx_distinct_profile(spark, data_dir),
        fetch_sql_rows(data_dir, statement),
    )


def test_approx_customer_reach(spark, data_dir):
    exact_rows = fetch_exact_rows(
        data_dir,
        """SELECT city, transaction_month, count(*), count(DISTINCT email) FROM sales
        WHERE city IS NOT NULL AND email <> sha256('') GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
    )
    assert_close_counts(
        investigations.approx_customer_reach(spark, data_dir), exact_rows
    )


def test_approx_frequent_values(spark, data_dir):
    columns = ("product_id", "product_name", "email", "phone")
    rows = fetch_exact_rows(
        data_dir,
        f"""SELECT product_id::VARCHAR, product_name, {sql.masked("email")}, {sql.masked("phone")}
        FROM raw""",
    )
    counts = Counter(
        cell for row in rows for cell in zip(columns, row) if cell[1] is not None
    )
    actual = {
        (name, value): count
        for name, value, count in profiling.approx_frequent_values(
            spark, data_dir
        ).collect()
    }
    assert {
        cell for cell, count in counts.items() if count >= 0.01 * len(rows)
    } <= actual.keys()
    for cell, estimate in actual.items():
        assert counts[cell] >= 0.005 * len(rows) >= abs(estimate - counts[cell])


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(0, 400_000, numPartitions=9).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 4500 THEN 'early'
        WHEN id % 250 = 1 THEN 'too rare' ELSE string(id) END AS name"""
    )
    actual = dict(sketches.frequent_values(df, ["name"]).drop("column_name").collect())
    assert actual == pytest.approx({"spread": 4000, "early": 4455}, abs=800)
    exact_rows = [("table", "name", 400_000, df.distinct().count())]
    assert_close_counts(sketches.approx_distinct_profile({"table": df}), exact_rows)


def test_approx_order_value_quantiles(spark, data_dir):
    revenues = dict(
        fetch_exact_rows(
            data_dir,
            """SELECT category, list(revenue ORDER BY revenue) FROM sales
            WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY 1""",
        )
    )
    actual = sorted(kpis.approx_order_value_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (name, p) for name in sorted(revenues) for p in (25, 50, 75, 90, 99)
    ]
    for category, percentile, row_count, value in actual:
        values = revenues[category]
        assert row_count == len(values) and value in values
        assert bisect_left(values, value) <= (percentile / 100 + 0.005) * row_count + 1
        assert bisect_right(values, value) >= (percentile / 100 - 0.005) * row_count - 1


def test_audit_sample_has_exact_stratum_sizes_and_is_unbiased(spark, data_dir):
    ranked_rows = fetch_exact_rows(
        data_dir,
        """SELECT transaction_id, source, category, count(*) OVER (PARTITION BY source, category),
        row_number() OVER (PARTITION BY source, category ORDER BY transaction_id NULLS FIRST)
        FROM sales""",
    )
    ranks = {tuple(row): rank for *row, rank in ranked_rows}
    sample = [
        tuple(row) for row in investigations.audit_sample(spark, data_dir).collect()
    ]
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        row[1:]: math.ceil(row[3] / 100) for row in ranks
    }
    offsets = [(ranks[row] - 0.5) / row[3] - 0.5 for row in sample]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(sample))


def test_identity_clusters(spark, data_dir):
    hash_exprs = [
        f"nullif({sql.masked(name)}, sha256(''))" for name in ("email", "phone")
    ]
    rows = fetch_exact_rows(data_dir, f"SELECT {', '.join(hash_exprs)} FROM raw")
    edges = [[node for node in zip(("email", "phone"), row) if node[1]] for row in rows]
    expected = []
    for cluster in components_of(edges):
        cluster_id = min(contact_hash for _, contact_hash in cluster)
        expected += [(*node, cluster_id, len(cluster)) for node in cluster]
    assert_same_rows(
        investigations.customer_identity_clusters(spark, data_dir), expected
    )


def test_orphan_name_match(spark, data_dir):
    name = f"coalesce({sql.normalized('product_name')}, '')"
    products = fetch_exact_rows(data_dir, f"SELECT {name}, product_id FROM products")
    expected = []
    for *key, orphan_name in fetch_exact_rows(
        data_dir,
        f"SELECT source, row_seq, {name} FROM raw ANTI JOIN products USING (product_id)",
    ):
        distances = [
            (edit_distance(orphan_name, catalogue_name), product_id)
            for catalogue_name, product_id in products
            if orphan_name
            and catalogue_name
            and abs(len(orphan_name) - len(catalogue_name)) <= 2
        ]
        distance, product_id = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append((*key, product_id, distance))
    assert_same_rows(investigations.orphan_name_match(spark, data_dir), expected)


def test_free_form_dates_match_all_strictly_parsed_dates(spark, data_dir):
    strict = fetch_exact_rows(
        data_dir, "SELECT source, row_seq, transaction_date, day FROM raw"
    )
    free_form = set(
        map(tuple, cleaning.parse_free_form_dates(spark, data_dir).collect())
    )
    assert len(free_form) == len(strict)
    assert {row for row in strict if row[-1]} <= free_form


def test_predicts_category_for_every_record_from_product_name_only(
    spark, data_dir, sample_dir
):
    name_expr = f"coalesce({sql.normalized('product_name')}, '')"
    records = fetch_exact_rows(
        data_dir,
        f"""SELECT record_id, label, {name_expr} AS name,
        name IN (SELECT {name_expr} FROM raw WHERE label IS NOT NULL) FROM feed""",
    )
    actual = predictions.learn_missing_categories(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in records])
    predicted = {row.record_id: row.predicted_category for row in actual}
    assert set(predicted.values()) <= set(CATEGORY_SPELLINGS)
    assert len({(row[2], predicted[row[0]]) for row in records}) == len(
        {row[2] for row in records}
    )

    scored = [
        (predicted[key] == label, seen)
        for key, label, name, seen in records
        if label and name
    ]
    if data_dir == sample_dir:
        assert np.mean([is_correct for is_correct, _ in scored]) >= 0.9
        assert np.mean([is_correct for is_correct, seen in scored if not seen]) >= 0.7


def test_predicted_prices_outperform_catalogue_baseline_on_test_set(
    spark, data_dir, sample_dir
):
    sales = fetch_exact_rows(
        data_dir,
        """SELECT transaction_id, CASE WHEN NOT coalesce(own_price > 0, false) THEN 'missing'
        WHEN transaction_id % 5 = 0 THEN 'test' ELSE 'train' END, std_price, own_price
        FROM sales WHERE transaction_id IS NOT NULL AND std_price > 0""",
    )
    actual = predictions.learn_missing_prices(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in sales])
    predicted = {row.transaction_id: row.predicted_price for row in actual}
    assert all(0 < price < math.inf for price in predicted.values())

    errors = [
        (
            abs(predicted[key] / actual_price - 1),
            abs(catalogue_price / actual_price - 1),
        )
        for key, split, catalogue_price, actual_price in sales
        if split == "test"
    ]
    if data_dir == sample_dir:
        model_error, baseline_error = np.median(errors, axis=0)
        assert model_error < baseline_error / 4


def test_failure_risk_auc_and_calibration_on_test_set(spark, data_dir, sample_dir):
    sales = fetch_exact_rows(
        data_dir,
        f"""SELECT transaction_id, CASE WHEN transaction_id % 5 = 0 THEN 'test' ELSE 'train' END,
        EXISTS (FROM raw WHERE transaction_id = sales.transaction_id AND {sql.FAILED})
        FROM sales WHERE transaction_id IS NOT NULL""",
    )
    actual = predictions.payment_failure_risk(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in actual], sales)
    assert all(0 <= row.risk <= 1 for row in actual)

    test_pdf = pd.DataFrame(
        [row[2:] for row in actual if row.split == "test"], columns=["failed", "risk"]
    )
    if data_dir == sample_dir:
        failure_count = test_pdf.failed.sum()
        mean_rank = test_pdf.risk.rank()[test_pdf.failed].mean()
        assert (mean_rank - (failure_count + 1) / 2) / (
            len(test_pdf) - failure_count
        ) >= 0.7
        assert abs(test_pdf.risk.mean() - test_pdf.failed.mean()) <= 0.02


def test_held_out_sales_do_not_leak_into_training(spark, tmp_path):
    rows = [sale(i, price=9.0 if i % 5 == 0 else 900.0) for i in range(60)]
    rows += [sale(i, payment_status="failed") for i in range(0, 60, 5)]
    input_dir = write_tables(tmp_path, retail_data1=rows)
    assert all(
        abs(row.predicted_price - 900) < 1
        for row in predictions.learn_missing_prices(spark, input_dir).collect()
    )
    assert {
        r.risk for r in predictions.payment_failure_risk(spark, input_dir).collect()
    } == {0.0}


def test_segments_are_compact_and_depend_only_on_features(spark, data_dir, sample_dir):
    actual = predictions.customer_segments(spark, data_dir).collect()
    customers = fetch_sql_rows(data_dir, investigations.CUSTOMER_SUMMARY_SQL)
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in customers])
    assert {row.segment for row in actual} <= {0, 1, 2, 3}
    assert len({row[1:] for row in actual}) == len({row[1:3] for row in actual})

    if data_dir == sample_dir:
        points = np.log1p([(row.purchases, max(row.revenue, 0)) for row in actual])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row.segment for row in actual])
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.98
        assert (
            distances[np.arange(len(actual)), segments].sum() <= 0.3 * (points**2).sum()
        )
        assert list(centroids[:, 1]) == sorted(centroids[:, 1])


def test_identical_customers_share_one_segment(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, retail_data1=[sale(n, email=f"{n}@example.com") for n in range(9)]
    )
    assert {
        row.segment for row in predictions.customer_segments(spark, input_dir).collect()
    } == {0}


def test_price_model_learns_1000x_markup(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, retail_data1=[sale(i, price=1e6) for i in range(60)]
    )
    predicted = (
        predictions.learn_missing_prices(spark, input_dir).first().predicted_price
    )
    assert predicted == pytest.approx(1e6, rel=1e-3)
