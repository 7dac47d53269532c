"""Shuffle and edge-case tests for the most expensive jobs. All reports are synthetic."""

import os
from collections import namedtuple
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, md5, size, upper

from caselake import jobs, workspace
from caselake.operators import codebook
from caselake.operators.constraints import ConstraintViolation
from caselake.plans.cases import case_star
from caselake.sources.buckets import BucketSpec
from caselake.sources.lake import Lake
from tests.builders import count_rows, make_corpus_rows, report, write_table

Shuffle = namedtuple("Shuffle", "keys types rows")


def collect_shuffle_stats(*dfs):
    """Execute ``dfs`` and return the partition keys, column types and row count of each shuffle."""

    def find_shuffles(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from find_shuffles(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from find_shuffles(node.plan())
        elif name == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            yield Shuffle(
                node.outputPartitioning().toString(),
                node.schema().catalogString(),
                row_count,
            )
        for index in range(children.size()):
            yield from find_shuffles(children.apply(index))

    for df in dfs:
        df.collect()
    return [
        shuffle
        for df in dfs
        for shuffle in find_shuffles(df._jdf.queryExecution().executedPlan())
    ]


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrames that jobs materialize to scratch tables during a test."""
    captured_dfs = []
    original_write = workspace._write_and_read

    def spy_write(df, path):
        captured_dfs.append(df)
        return original_write(df, path)

    monkeypatch.setattr(workspace, "_write_and_read", spy_write)
    return captured_dfs


def write_data_dir(directory, rows):
    write_table(directory, "safety_reports", rows)
    write_table(directory, "product_catalog", [(1, "Xyrem"), (2, "Wakix")])
    return str(directory)


def test_representative_selection_shuffles_only_linked_reports(spark, tmp_path, steps):
    linked_reports = [report("a", companynumb="C"), report("b", duplicatenumb=["C"])]
    documents = linked_reports + [report(str(i)) for i in range(50)]
    assert (
        jobs.build_case_star(
            spark, write_data_dir(tmp_path, make_corpus_rows(documents))
        ).count()
        == 51
    )
    assert (
        0
        < sum(s.rows for s in collect_shuffle_stats(*steps) if "case_id" in s.keys)
        <= len(linked_reports)
    )


def test_case_star_handles_edge_cases(scattered_spark, lake, tmp_path):
    rows = make_corpus_rows(
        [
            report(None),
            report(""),
            report("1", ["Wakix"], ["Stale"], safetyreportversion=None),
            report(
                "1", ["xyrem", "XYREM 5MG", None, "", "tea"], ["Rash", "Rash", None, ""]
            ),
            report("2", terms=["Outdone"], companynumb="C"),
            report(
                "3",
                ["Wakix"],
                duplicatenumb=["C", None],
                published_at=datetime(2025, 1, 1),
            ),
            report("4", terms=["Undated"], duplicatenumb=["C"], published_at=None),
            report("5", [], []),
            {"safetyreportid": "6", "patient": None},
        ]
    )
    facts_df = jobs.build_case_star(
        scattered_spark, write_data_dir(tmp_path, rows * 2), lake.root
    )
    assert count_rows(facts_df, *facts_df.columns[:5]) == {
        ("1", "XYREM", "Rash", 1, "1"): 1,
        ("1", "XYREM", "", 1, "1"): 1,
        ("2", "WAKIX", "Nausea", 3, "3"): 1,
    }
    star = case_star.CaseStar(lake)
    assert count_rows(star.table("cases"), "case_id") == dict.fromkeys("1256", 1)
    expected_unresolved = [("1", 3, None), ("1", 4, ""), ("1", 5, "tea")]
    assert count_rows(star.table(case_star.UNRESOLVED)) == dict.fromkeys(
        expected_unresolved, 1
    )


def test_only_rare_spellings_are_shuffled_and_none_are_dropped(
    scattered_spark, lake, tmp_path, steps, monkeypatch
):
    monkeypatch.setattr(case_star, "_COMMON_SPELLINGS", 1, raising=False)
    rare_spellings = ["xyrem", "Wakix", "tea", None]
    documents = [
        report("rare", ["XYREM", *rare_spellings]),
        *(report(str(i)) for i in range(50)),
    ]
    data_dir = write_data_dir(tmp_path, make_corpus_rows(documents))
    facts_df = jobs.build_case_star(scattered_spark, data_dir, lake.root)
    assert count_rows(facts_df, "drug_name") == {"XYREM": 51, "WAKIX": 1}
    unresolved_df = case_star.CaseStar(lake).table(case_star.UNRESOLVED)
    assert count_rows(unresolved_df) == {("rare", 4, "tea"): 1, ("rare", 5, None): 1}
    assert sum(
        s.rows for s in collect_shuffle_stats(*steps) if "index:int" in s.types
    ) == len(rare_spellings)


def test_stored_case_star_view_needs_no_shuffle(spark, tmp_path):
    documents = [
        report(str(i), ["Xyrem", "Wakix"], ["Rash", "Cough"]) for i in range(40)
    ]
    root = os.path.relpath(tmp_path / "it's a lake")
    expected = count_rows(
        jobs.build_case_star(
            spark, write_data_dir(tmp_path, make_corpus_rows(documents)), root
        )
    )
    assert expected.total() == len(expected) == 160

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    star = case_star.CaseStar(Lake(session, root))
    assert (
        count_rows(star.view())
        == count_rows(session.table(case_star.VIEW_NAME))
        == expected
    )
    assert not collect_shuffle_stats(star.view())
    assert star.view().filter("case_id = '7'").count() == 4
    assert all(table.isTemporary for table in session.catalog.listTables())

    unbucketed_release = star.draft()
    for name in star.declared:
        star.write(unbucketed_release, name, star.table(name))
    star.publish(unbucketed_release)
    assert count_rows(star.view()) == expected


def test_case_star_rejects_duplicate_facts_and_null_terms(
    spark, lake, tmp_path, monkeypatch
):
    original_write = BucketSpec.write

    def write_with_invalid_rows(bucket_spec, df, path):
        if path.endswith("case_reactions"):
            df = workspace.materialize(df)
            df = df.union(df.replace("Rash", None))
        return original_write(bucket_spec, df, path)

    monkeypatch.setattr(BucketSpec, "write", write_with_invalid_rows)
    data_dir = write_data_dir(
        tmp_path, make_corpus_rows([report("1", terms=["Cough", "Rash"])])
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        jobs.build_case_star(spark, data_dir, lake.root)
    assert str(exc_info.value).split("; ") == [
        "1 rows of case_reactions have fact null",
        "2 rows of case_reactions have fact {1, 1, Cough}",
    ]
    assert not case_star.CaseStar(lake).exists()


@pytest.fixture(scope="module")
def twins(spark):
    """Return two names whose 32-bit hashes collide."""
    names_df = spark.range(400_000).select(
        upper(md5(col("id").cast("string"))).alias("name")
    )
    hash_groups_df = names_df.groupBy(F.hash("name")).agg(
        collect_list("name").alias("names")
    )
    return sorted(hash_groups_df.filter(size("names") == 2).first().names)


def test_codebook_uses_narrowest_collision_free_type(spark, twins, monkeypatch):
    def get_code_type(texts):
        df = spark.range(2).select(lit(texts).alias("texts"))
        [text_codebook] = codebook.build_codebooks(df, col("texts"))
        encoded_df = df.select(
            explode(text_codebook.encode(col("texts"))).alias("text")
        )
        assert count_rows(text_codebook.decode(encoded_df, "text")) == dict.fromkeys(
            texts, 2
        )
        return encoded_df.dtypes[0][1]

    assert get_code_type(["", "a", "A", "a ", "ß"]) == "int"
    assert get_code_type(twins) == "bigint"
    monkeypatch.setattr(codebook, "_HASHES", (F.hash,))
    assert get_code_type(twins) == "string"


@pytest.fixture
def odd_signals_dir(tmp_path, twins):
    """Write three eligible reports plus superseded, null-ID and empty ones, duplicating each row."""
    name_a, name_b = twins
    documents = [
        report(None, ["XYREM", name_a], [name_a]),
        report("1", ["XYREM", "STALE"], ["Stale"], safetyreportversion=None),
        report(
            "1", ["xyrem.", "XYREM 5MG", name_a, None, " "], [name_a, name_a, "", None]
        ),
        report("", ["XYREM", name_b], [name_b]),
        report("2", [name_a], [name_a]),
        report("3", ["XYREM", name_a], [name_a]),
        report("3", ["XYREM", name_a], [], safetyreportversion=2),
        {"safetyreportid": "4", "patient": None},
    ]
    return write_data_dir(tmp_path, make_corpus_rows(documents) * 2)


def test_interaction_screen_handles_edge_cases(scattered_spark, odd_signals_dir, twins):
    name_a, name_b = twins
    assert count_rows(
        jobs.interaction_screen(scattered_spark, odd_signals_dir, min_reports=1)
    ) == {
        ("XYREM", name_a, name_a, 1, 1, 1.0, 0.0, 1.0, 1.0): 1,
        ("XYREM", name_a, "", 1, 1, 1.0, 0.0, 0.0, None): 1,
        ("XYREM", name_b, name_b, 1, 1, 1.0, 0.0, None, None): 1,
    }


def test_disproportionality_handles_edge_cases(scattered_spark, odd_signals_dir, twins):
    name_a, name_b = twins
    signals_df = jobs.disproportionality_signals(
        scattered_spark, odd_signals_dir, min_reports=1
    )
    assert count_rows(signals_df, "drug_name", "reaction_term", *"abcd") == {
        ("XYREM", name_a, 1, 1, 1, 0): 1,
        ("XYREM", name_b, 1, 1, 0, 1): 1,
        ("XYREM", "", 1, 1, 0, 1): 1,
        (name_a, name_a, 2, 0, 0, 1): 1,
        (name_a, "", 1, 1, 0, 1): 1,
        (name_b, name_b, 1, 0, 0, 2): 1,
    }


def test_unreported_target_does_not_match_on_hash_collision(spark, tmp_path, twins):
    reported, unreported = twins
    data_dir = write_data_dir(
        tmp_path, make_corpus_rows([report("1", [reported, "TEA"])])
    )
    assert (
        jobs.interaction_screen(spark, data_dir, [reported], min_reports=1).count() == 1
    )
    assert jobs.interaction_screen(
        spark, data_dir, [unreported], min_reports=1
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [jobs.disproportionality_signals, jobs.interaction_screen]
)
def test_products_and_terms_are_shuffled_as_numeric_codes(
    spark, sample_dir, steps, job
):
    job(spark, sample_dir)
    count_shuffle, version_shuffle = collect_shuffle_stats(steps[-1])
    assert (
        "string" not in count_shuffle.types
        and "array<string>" not in version_shuffle.types
    )


@pytest.mark.parametrize(
    "job", [jobs.interaction_screen, jobs.disproportionality_signals]
)
def test_code_aggregation_halves_advisory_partition_size(
    spark, odd_signals_dir, monkeypatch, job
):
    session = spark.newSession()
    partition_sizes = []
    original_write = workspace._write_and_read
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def spy_write(df, path):
        partition_sizes.append(session.conf.get(conf_key))
        return original_write(df, path)

    monkeypatch.setattr(workspace, "_write_and_read", spy_write)
    session.conf.set(conf_key, "2k")
    job(session, odd_signals_dir)
    assert (partition_sizes[0], partition_sizes[-1], session.conf.get(conf_key)) == (
        "2k",
        "1024",
        "2k",
    )
