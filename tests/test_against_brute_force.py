"""Compare distributed operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor

from fieldlake.operators import ranking
from fieldlake.operators.components import connected_components
from fieldlake.operators.merge import select_new_records
from fieldlake.operators.proximity import DENSE_CELL_THRESHOLD
from fieldlake.plans.fieldwork.revisits import near_duplicate_households
from tests.support import make_export, make_df, make_submission, values, write_landing


def test_running_totals_accumulate_across_range_buckets(spark):
    rng = random.Random(1)
    rows = [
        (group, position, rng.randrange(5))
        for group in "ab"
        for position in rng.sample(range(-50, 50), 40)
    ]
    df = make_df(spark, "g STRING, place INT, amount INT", rows)
    totals_df = ranking.add_running_totals(
        df, ["g"], "place", floor(col("place") / 7), ["amount"]
    )
    assert values(totals_df, "g", "place", "amount_so_far", "amount_in_group") == [
        (
            group,
            position,
            sum(n for g, p, n in rows if g == group and p <= position),
            sum(n for g, _, n in rows if g == group),
        )
        for group, position, _ in sorted(rows)
    ]


def test_medians_are_exact_for_odd_even_and_tied_groups(spark):
    rng = random.Random(2)
    groups = {size: [rng.randrange(12) for _ in range(size)] for size in range(1, 40)}
    rows = [
        (size, value) for size, sample in groups.items() for value in [*sample, None]
    ]
    medians_df = ranking.exact_median(
        make_df(spark, "size INT, value INT", rows), ["size"], "value", 3
    )
    assert dict(values(medians_df)) == {
        size: statistics.median(sample) for size, sample in groups.items()
    }


def test_replicate_rows_produces_exact_counts(spark):
    counts = [1, 2, 10_000, 10_001, 25_000]
    replicated_df = ranking.replicate_rows(
        make_df(spark, "n BIGINT", [(n,) for n in counts]), col("n")
    )
    assert values(replicated_df.groupBy("n").count()) == [(n, n) for n in counts]


def test_select_new_records_matches_sequential_appends(spark):
    rng = random.Random(3)
    rows = [(row, rng.randrange(6), f"id{rng.randrange(30)}") for row in range(150)]
    seen_ids, expected = {"id1", "id2"}, []
    existing_df = make_df(spark, "id STRING", [("id1",), ("id2",), ("id2",)])
    for batch_id in range(6):
        expected += [
            row for row in rows if row[1] == batch_id and row[2] not in seen_ids
        ]
        seen_ids |= {row[2] for row in expected}
    incoming_df = make_df(spark, "row INT, delivery INT, id STRING", rows)
    assert values(
        select_new_records(incoming_df, "id", ["delivery"], existing_df)
    ) == sorted(expected)


def test_connected_components_on_shuffled_chain_star_and_random_graphs(spark, tmp_path):
    rng = random.Random(4)
    edges = list(itertools.pairwise(rng.sample(range(-60, 60), 120)))
    edges += [(999, leaf) for leaf in range(100, 200)] + [(7000, 7000)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    result_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", [*edges, (5, None)]),
        "a",
        "b",
        str(tmp_path),
    )
    assert values(result_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def distance_metres(left: dict, right: dict) -> float:
    def to_unit_vector(row: dict) -> list[float]:
        lat = math.radians(float(row["latitude"]))
        lon = math.radians(float(row["longitude"]))
        return [
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        ]

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(left), to_unit_vector(right)) / 2))
    )


def test_near_duplicates_in_sparse_and_dense_cells_and_at_pole_and_antimeridian(
    spark, tmp_path
):
    rng = random.Random(5)
    points = [(10 + rng.random() / 400, 7 + rng.random() / 400) for _ in range(100)]
    points += [
        (12.5 + rng.random() / 3000, 8.25) for _ in range(6 * DENSE_CELL_THRESHOLD)
    ]
    points += [(90 - rng.random() / 5000, rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (0.0, rng.choice([-1, 1]) * (180 - rng.random() / 5000)) for _ in range(30)
    ]
    rows = [
        make_submission(
            f"u{rng.randrange(250)}",
            latitude=repr(lat),
            longitude=repr(lon),
            household_headname="".join(rng.choices("bBé🙂", k=rng.randrange(1, 12))),
            unique_code=rng.choice(["", "C1", "C2"]),
        )
        for lat, lon in points
    ]
    rows += rng.sample(rows, 40)
    expected = {}
    for (left_id, left), (right_id, right) in itertools.combinations(
        enumerate(rows, 1), 2
    ):
        if (
            left["_uuid"] != right["_uuid"]
            and (metres := distance_metres(left, right)) <= 25
        ):
            if (
                edits := edit_distance(
                    left["household_headname"].lower(),
                    right["household_headname"].lower(),
                )
            ) <= 2:
                same_code = left["unique_code"] == right["unique_code"] != ""
                expected[left_id, right_id] = (
                    pytest.approx(metres, abs=1e-6),
                    edits,
                    same_code,
                )
    invalid_cases = [
        ("0", "0.0", "Ada"),
        ("91", "7", "Ada"),
        ("11.7N", "7", "Ada"),
        ("5", "5", "NA"),
    ]
    rows += [
        make_submission(uuid, latitude=lat, longitude=lon, household_headname=name)
        for lat, lon, name in invalid_cases
        for uuid in "xy"
    ]
    actual = values(
        near_duplicate_households(
            spark,
            write_landing(tmp_path, exports=[make_export(1, "amr")], households=rows),
        )
    )
    assert len(expected) > 1000
    assert Counter(pair[:2] for pair in actual) == Counter(list(expected))
    assert {pair[:2]: pair[3:] for pair in actual} == expected
