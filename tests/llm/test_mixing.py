from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.errors import PySparkException

from loadloom.llm.jobs import mix_sources
from loadloom.llm.mixing import Curriculum, round_robin_schedules
from loadloom.llm.settings import CURRICULUM
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import Doc, assert_no_python_udfs, in_order, table, split_words


def reference_capped_targets(sizes):
    """Cap each target at twice its source's size, redistributing the excess until all fit."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def test_each_source_is_within_half_a_document_of_target(
    spark, corpus, corpus_dir, capsys
):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc in corpus:
        sizes[doc.source] += len(split_words(doc.text))
    source_by_doc = {
        (doc.doc_id, len(split_words(doc.text))): doc.source for doc in corpus
    }
    result_df = mix_sources(spark, corpus_dir)
    rows = result_df.collect()
    assert len(rows) == len(corpus)
    for row in rows:
        rows_by_source[source_by_doc[row.doc_id, row.size]].append(row)
    for source, target in reference_capped_targets(sizes).items():
        group = rows_by_source[source]
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        assert all(row.source_size == sizes[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
    assert_no_python_udfs(result_df, capsys)


def test_mix_sources_word_counts_match_sorted_training_steps(spark, corpus_dir):
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        rows = mix_sources(spark, corpus_dir).collect()
    finally:
        spark.conf.unset(coalesce_conf_key)
    steps, positions = zip(
        *sorted(pair for row in rows for pair in zip(row.steps, row.positions))
    )
    assert steps == tuple(range(len(steps))) and list(positions) == sorted(positions)
    assert all(row.taken == row.size * len(row.steps) for row in rows)


def test_training_order_follows_cumulative_schedule_weights(spark):
    schedules = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "pausing": [3.0, 0.0, 0.0, 3.0],
        "steady": [1.0],
        "muted": [0.0],
    }
    sources = [*schedules, "unlisted"]
    docs = table(spark, [Doc(n, "a b", source=sources[n % 6]) for n in range(1200)])
    schedules_df = make_df(
        spark, "source string, schedule array<double>", list(schedules.items())
    )
    mixed_pdf = (
        Curriculum(lambda _: schedules_df, budget=1.0, max_epochs=2)
        .mix(docs)
        .toPandas()
    )
    assert mixed_pdf.position.is_monotonic_increasing
    assert mixed_pdf.source.value_counts().to_dict() == dict.fromkeys(sources[:4], 300)
    grid = np.linspace(0, 1, 20_001)
    for source, group in mixed_pdf.groupby("source"):
        weights = schedules[source]
        cumulative = np.interp(grid, np.linspace(0, 1, len(weights)), weights).cumsum()
        scheduled_counts = 300 * np.interp(
            group.position, grid, cumulative / cumulative[-1]
        )
        np.testing.assert_allclose(scheduled_counts, np.arange(300) + 0.5, atol=0.05)
        assert group.epoch.tolist() == [0] * 200 + [1] * 100


def test_budget_above_all_caps_includes_every_non_blank_document_in_each_epoch(docs):
    mixed_df = Curriculum(round_robin_schedules([[1]]), budget=9, max_epochs=2).mix(
        docs
    )
    non_blank = [
        row for row in collect_sorted_rows(docs.drop("position")) if split_words(row[1])
    ]
    assert collect_sorted_rows(mixed_df.drop("epoch", "position")) == in_order(
        non_blank * 2
    )


def test_plan_is_independent_of_partitioning(spark, docs, monkeypatch):
    expected = collect_sorted_rows(CURRICULUM.plan(docs, ["doc_id"]))
    monkeypatch.setattr("loadloom.llm.mixing.shuffle_partitions", lambda _: 500)
    assert (
        collect_sorted_rows(CURRICULUM.plan(docs.repartition(5), ["doc_id"]))
        == expected
    )


def test_handles_empty_input_and_rejects_negative_weights(no_docs, docs):
    assert CURRICULUM.mix(no_docs).isEmpty()
    with pytest.raises(PySparkException, match="not negative"):
        Curriculum(round_robin_schedules([[1, -1]])).plan(docs)
