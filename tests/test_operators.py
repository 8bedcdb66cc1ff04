"""Test operators that avoid full-group sorts and self-joins against pure Python references."""

import random
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from reelpulse.operators import bitmaps, ordered
from reelpulse.operators.components import with_component
from reelpulse.plans.alerts import group_co_alerting_cities
from tests.support import at, make_df, sort_rows, collect_sorted


def _make_skewed_series(seed: int) -> list[tuple]:
    """Generate ``(key, position, value)`` rows with a null key, null values and one hot key."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot"] * 4 + ["cold", None]),
            position,
            rng.choice([None, *range(-9, 9)]),
        )
        for position in rng.sample(range(-300, 300), 400)
    ]


def _reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def test_running_aggregates_span_blocks(spark):
    rows = _make_skewed_series(1)
    result_df = ordered.with_running_aggregates(
        make_df(spark, "key string, at int, value int", rows),
        keys=["key"],
        order=["at"],
        so_far=ordered.before(F.sum, "value"),
        least_ahead=ordered.after(F.min, "value"),
    )
    expected = []
    for key, position, value in rows:
        non_null = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in non_null if p < position]
        min_after = min((v for p, v in non_null if p > position), default=None)
        expected.append(
            (key, position, value, sum(preceding) if preceding else None, min_after)
        )
    assert collect_sorted(result_df) == sort_rows(expected)


def test_bounded_windows_span_blocks(spark):
    rows = _make_skewed_series(2)
    result_df = ordered.with_bounded_windows(
        make_df(spark, "key string, at bigint, value int", rows),
        keys=["key"],
        position="at",
        reach=(20, 3),
        columns=lambda window: {"near": count("*").over(window.rangeBetween(-20, 3))},
        block_length=16,
    )
    assert collect_sorted(result_df) == sort_rows(
        (
            key,
            position,
            value,
            sum(k == key and -20 <= p - position <= 3 for k, p, _ in rows),
        )
        for key, position, value in rows
    )


def test_bitmap_runs_round_trip_distinct_values(spark):
    numbers = [*range(-130, 200), *random.Random(3).choices(range(300, 900), k=500)]
    numbers += [-(2**63), 2**63 - 1]
    bitmap_df = bitmaps.pack_bitmaps(
        make_df(spark, "n bigint", [(n,) for n in numbers]), [], col("n")
    )
    runs = collect_sorted(bitmap_df.select(inline(bitmaps.extract_bit_runs())))
    assert [n for first, last in runs for n in range(first, last + 1)] == sorted(
        set(numbers)
    )


def test_connected_components_span_partitions(spark, either_join):
    rng = random.Random(4)
    nodes = rng.sample(range(10**6), 1500)
    edges = list(zip(nodes[:600], nodes[1:601], strict=True))
    edges += [(nodes[700], neighbor) for neighbor in nodes[700:1100]]
    edges += [tuple(rng.choices(nodes[1100:], k=2)) for _ in range(150)] * 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        nodes_df = make_df(spark, "node bigint", [(node,) for node in nodes])
        labels = dict(
            collect_sorted(
                with_component(
                    nodes_df, "node", make_df(spark, "a long, b long", edges)
                )
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _reference_components(nodes, labels.items()) == _reference_components(
        nodes, edges
    )
    assert all(labels[a] == labels[b] for a, b in edges)


def test_city_groups_match_all_pairs_comparison(spark):
    rng = random.Random(5)
    minutes = {
        f"c{n}": {0, *rng.sample(range(150), rng.randrange(12))} for n in range(120)
    }
    minutes |= {f"twin{n}": {200, 201} for n in range(40)} | {
        f"one{n}": {0} for n in range(9)
    }
    minutes |= {
        "off": {0.5, 200.5, 201.5},
        "beat": {200.5, 201.5},
        "wide": set(range(200, 210)),
    }
    edges = [
        (a, b)
        for a, b in combinations(minutes, 2)
        if len(minutes[a] & minutes[b])
        >= max(2, Fraction(len(minutes[a] | minutes[b]), 5))
    ]
    rows = [(city, at(minute)) for city in minutes for minute in minutes[city]]
    result_df = group_co_alerting_cities(
        make_df(spark, "city string, window_start timestamp", rows)
    )
    assert collect_sorted(result_df) == sort_rows(
        (city, len(minutes[city]), min(group), len(group))
        for city, group in _reference_components(minutes, edges).items()
    )
