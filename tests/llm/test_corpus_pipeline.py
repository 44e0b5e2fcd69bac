"""Stages of the corpus pipeline on rows whose doc_id is null or repeated."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_contaminated, keep_one_of_group, run
from tests.llm.rows import documents, invented, odd_documents


def pairs(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_one_document_of_a_group_is_kept(spark):
    docs = odd_documents(spark)
    kept = keep_one_of_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert pairs(kept) == Counter({*pairs(docs)} - {(17, "a b")})


def test_near_copies_are_dropped_by_text_not_by_id(spark):
    one, two, three, other = (invented(100, seed) for seed in range(4))
    rows = [(3, one), (7, one + " end"), (7, other), (None, one + " more"), (9, two), (9, two + " end"), (None, three),
            (None, three + " end"), (None, three)]
    kept = pairs(keep_one_of_group(spark, documents(spark, [text for _, text in rows], [i for i, _ in rows]), ""))
    assert kept[3, one] == kept[7, other] == 1
    assert kept[9, two] + kept[9, two + " end"] == 1 == kept[None, three] + kept[None, three + " end"]
    assert sum(kept.values()) == 4
    unique = documents(spark, [one, one + " end", other], [None, 2, 2])
    assert pairs(keep_one_of_group(spark, unique, "")) == Counter([(2, one + " end"), (2, other)])


def test_contaminated_rows_are_dropped_by_text_not_by_id(spark, tmp_path):
    docs = odd_documents(spark)
    leaked = {(i, text) for i, text in pairs(docs) if text and text.startswith(("another text", "no id"))}
    items = [(i, text) for i, (_, text) in enumerate(leaked)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and len(leaked) == 2
    assert pairs(kept) == Counter({pair: n for pair, n in pairs(docs).items() if pair not in leaked})


def test_passages_of_odd_rows_stay(spark):
    docs = keep_one_of_group(spark, odd_documents(spark), "")
    assert pairs(cut_repeated_passages(spark, docs, "")) == pairs(docs)


def test_stages_keep_columns_of_any_name(spark, small_dir):
    names = ["score", "known", "other", "again", "row_key", "removed", "version", "member"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = docs.selectExpr("doc_id", "text", *[f"concat('{name} ', doc_id) as `{name}`" for name in names])
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, small_dir).toPandas()
        assert list(kept.columns) == docs.columns and 100 < len(kept) <= docs.count(), name
        for column in names:
            assert (kept[column] == column + " " + kept.doc_id.astype(str)).all()


def test_repeated_rows_keep_the_first_of_their_other_columns(spark):
    text = invented(50, 1)
    docs = spark.createDataFrame([(1, text, "b"), (1, text, "a"), (1, text, "c")], "doc_id long, text string, lang string")
    assert [r.lang for r in keep_one_of_group(spark, docs, "").collect()] == ["a"]


@pytest.mark.parametrize("rows", [0, None])
def test_the_whole_pipeline(spark, small_dir, tmp_path, rows):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table if rows is None or name != "documents" else table.limit(rows)).write.parquet(str(tmp_path / f"{name}.parquet"))
    pieces = run(spark, str(tmp_path)).toPandas()
    if rows == 0:
        assert pieces.empty
        return
    assert 100 < pieces.doc_id.nunique() < spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert (pieces.groupby("sequence_id").length.sum() <= 2048).all()
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
