"""Compare scaling utilities with brute force when a hot key holds at least a third of the rows."""

import math
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first, last, spark_partition_id

from tests.brute_force import components_of, edit_distance
from tests.comparison import assert_same_rows
from tillwright.scaling import sieve
from tillwright.scaling.as_of import as_of_join
from tillwright.scaling.census import profile_keys
from tillwright.scaling.clipping import sigma_clip
from tillwright.scaling.components import connected_components
from tillwright.scaling.fuzzy import fuzzy_match_names
from tillwright.scaling.lookup import lookup_join, with_key_in, without_key_in
from tillwright.scaling.ordered import Next, Previous, RunningSum, range_partition_rows
from tillwright.scaling.ranking import first_per_group_low_shuffle
from tillwright.scaling.sampling import stratified_sample


@pytest.fixture
def skewed_rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 90_000, numPartitions=32).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, skewed_rows, how):
    lookup_df = spark.range(400).selectExpr("CAST(id AS INT) AS key", "id * 2 AS value")
    salted_df = lookup_join(skewed_rows, lookup_df, ["key"], how)
    expected_df = skewed_rows.join(lookup_df, "key", how)
    assert salted_df.toArrow().sort_by("id").equals(expected_df.toArrow().sort_by("id"))


def test_salted_lookup_spreads_hot_and_null_keys(
    spark, as_if_large, configure, skewed_rows
):
    configure({"spark.sql.shuffle.partitions": "32"})
    joined_df = lookup_join(skewed_rows, spark.range(400).toDF("key"), ["key"])
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 90_000 / 8


def test_profile_keys_finds_duplicate_ids_and_hot_keys(
    spark, as_if_large, configure, skewed_rows
):
    configure({"spark.sql.shuffle.partitions": "32"})
    duplicates_df = spark.createDataFrame(
        [(1, 5), (1, None), (None, None)], "key bigint, id bigint"
    )
    key_profile = profile_keys(skewed_rows.union(duplicates_df), ["id"], ["key"])
    assert_same_rows(key_profile.repeated, [(5,), (None,)])
    lookup_df = spark.range(400).toDF("key")
    joined_df = lookup_join(
        skewed_rows, lookup_df, ["key"], keyed_like=key_profile.keyed_like
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 90_000 / 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(20_000), keys_df, ["id"]
    )
    assert keys_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 2_400


@pytest.mark.parametrize(
    "words, kind", [(1000, "bigint"), (2, "bigint"), (1000, "int")]
)
def test_key_filters_are_exact_with_saturated_bloom_filter_or_mismatched_types(
    spark, as_if_large, monkeypatch, words, kind
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    keys = [None, None, 3, 4, *range(600)]
    lookup_keys = [None, *[3] * 100, *range(0, 900, 9)]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key bigint")
    lookup_df = spark.createDataFrame([(key,) for key in lookup_keys], f"key {kind}")
    for key_filter, keeps_matches in [(with_key_in, True), (without_key_in, False)]:
        expected = [
            row for row in enumerate(keys) if (row[1] in lookup_keys) == keeps_matches
        ]
        assert_same_rows(key_filter(df, lookup_df, "key"), expected)


def test_first_per_group_low_shuffle_handles_hot_null_and_unique_keys(
    spark, as_if_large
):
    keys = [[7, None, i][i % 3] for i in range(900)] + [2, 5]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key bigint")
    latest_by_key = {key: (row_id, key) for row_id, key in enumerate(keys)}
    assert_same_rows(
        first_per_group_low_shuffle(df, ["key"], [desc("id")]), latest_by_key.values()
    )


@pytest.mark.parametrize("group_by", [["key"], []])
def test_ordered_scans_match_window_functions(spark, group_by):
    df = spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 40 END AS key",
        "IF(id = 4, NULL, hash(id)) AS time",
        "id % 7 - 3 AS amount",
        "IF(id % 97 < 3, id, NULL) AS rare",
    )
    scan_result = range_partition_rows(df, group_by, ["time"], slices=17).scan(
        total=RunningSum("amount"), before=Previous("rare"), after=Next("rare")
    )
    window = Window.partitionBy(*group_by).orderBy("time")
    expected_df = df.select(
        "*",
        F.sum("amount").over(window),
        last("rare", True).over(window.rowsBetween(-600, -1)),
        first("rare", True).over(window.rowsBetween(1, 600)),
    )
    assert_same_rows(scan_result.rows, expected_df)


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join_finds_nearest_version(spark, as_if_large, direction):
    rng = Random(2)

    def generate_key_and_time():
        return rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(40), None])

    rows = [(row_id, *generate_key_and_time()) for row_id in range(300)]
    versions = list(
        {generate_key_and_time() for _ in range(25)} | {(None, 3), (1, None)}
    )

    def find_nearest_time(key, time):
        times = [
            ts
            for version_key, ts in versions
            if None not in (key, time, ts) and version_key == key
        ]
        if direction == "backward":
            return max((ts for ts in times if ts <= time), default=None)
        return min((ts for ts in times if ts >= time), default=None)

    joined_df = as_of_join(
        spark.createDataFrame(rows, "id int, key int, time int"),
        spark.createDataFrame(versions, "key int, time int"),
        "key",
        "time",
        direction,
    )
    expected = [(row_id, find_nearest_time(key, time)) for row_id, key, time in rows]
    assert_same_rows(joined_df.select("id", "match.time"), expected)


@pytest.mark.parametrize("edges_per_chunk", [16, 100_000])
def test_connected_components_of_chains_stars_and_random_edges(spark, edges_per_chunk):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, 1000 + leaf) for leaf in range(1, 300)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(300)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (5001, None), (1, 0)], "a int, b int"
    )

    components = defaultdict(set)
    for node, component_id in connected_components(edges_df, edges_per_chunk).collect():
        components[component_id].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, components_of(edges))
    )


@pytest.mark.parametrize("crowd", [0, 2, 32])
def test_fuzzy_match_finds_nearest_name_at_any_length(spark, crowd):
    rng = Random(4)
    alphabet = "ab é📦"

    def add_typos(name, num_edits):
        for _ in range(num_edits):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [1, 2, 3, 5, *range(7, 12), 21, *range(62, 68), 150]
    base_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    names = [
        add_typos(base_name, rng.randrange(3))
        for base_name in base_names
        for _ in range(4)
    ]
    reference_rows = list(zip(names, rng.sample(range(1000), len(names))))
    query_names = {
        add_typos(name, rng.randrange(4)) for name in names for _ in range(8)
    }

    expected = []
    for name in query_names:
        candidates = [
            (edit_distance(name, reference_name), reference_id)
            for reference_name, reference_id in reference_rows
            if abs(len(reference_name) - len(name)) < 3
        ]
        distance, reference_id = min(candidates, default=(3, None))
        if distance <= 2:
            expected.append((name, reference_id, distance))
    matches_df = fuzzy_match_names(
        spark.createDataFrame([(name,) for name in query_names], "name string"),
        spark.createDataFrame(reference_rows, "name string, id int"),
        crowd,
    )
    assert_same_rows(matches_df, expected)
    assert {distance for *_, distance in expected} == {0, 1, 2} and len(expected) < len(
        query_names
    )


def test_fuzzy_match_picks_lowest_id_among_near_identical_names(spark):
    prefix = "a long name that every product of the family shares, followed by model "
    reference_df = spark.range(10_000).selectExpr(
        f"concat('{prefix}', lpad(id, 4, '0')) AS name", "id"
    )
    query_df = reference_df.selectExpr("regexp_replace(name, '.$', 'x') AS name")
    matches_df = fuzzy_match_names(query_df, reference_df).select("id", "distance")
    assert_same_rows(
        matches_df, [(reference_id, 1) for reference_id in range(0, 10_000, 10)]
    )


@pytest.mark.parametrize("values_per_task", [0, 10, 4_000, 50_000])
def test_sigma_clipping_within_and_across_tasks(spark, values_per_task):
    rng = Random(5)
    groups = {
        "alone": [5.0],
        "all equal": [0.1] * 30,
        "too few to tell": [1.0] * 9 + [1000.0],
        "equal after one": [0.1] * 30 + [1000.0],
        "one at a time": [1.0, 2.0] * 20 + [10.0**power for power in range(2, 8)],
        "hot": [
            rng.gauss(100, 5) * rng.choice([1] * 50 + [10, 0.1]) for _ in range(6000)
        ],
    }

    def compute_clipped_stats(values):
        retained, iterations = values, 0
        while len(set(retained)) > 1:
            mean, threshold = statistics.mean(retained), 3 * statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        num_outliers = len(values) - len(retained)
        return (
            len(retained),
            num_outliers,
            iterations,
            statistics.mean(retained),
            min(retained),
            max(retained),
        )

    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, (None, 1.0)], "name string, price double")
    clipped_df = sigma_clip(df, "name", "price", values_per_task=values_per_task)
    assert_same_rows(
        clipped_df,
        [(name, *compute_clipped_stats(values)) for name, values in groups.items()],
    )


def test_stratified_sample_is_exact_and_independent_of_partitioning(spark):
    population_df = spark.range(20_001).selectExpr(
        "id",
        """CASE WHEN id < 100 THEN 'even' WHEN id < 201 THEN NULL WHEN id = 201 THEN 'one'
        ELSE 'hot' END AS kind""",
    )

    def collect_sample(df, **options):
        return sorted(
            stratified_sample(
                df, ["kind"], ["id"], Fraction(1, 100), **options
            ).collect()
        )

    sample = collect_sample(population_df)
    stratum_sizes = {"even": 100, None: 101, "one": 1, "hot": 19_799}
    assert Counter((row.kind, row.stratum_rows) for row in sample) == {
        stratum: math.ceil(stratum[1] / 100) for stratum in stratum_sizes.items()
    }
    assert collect_sample(population_df.repartition(5), bucket_bits=3) == sample
    assert collect_sample(population_df, seed=1) != sample
