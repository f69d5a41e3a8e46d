"""End-to-end pipeline tests. The corpus is synthetic, including its toxic text."""

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import create_df


def write_corpus(folder, spark, rows: list, labels: list, benchmark_items: list) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_applies_each_filter_and_packs_remaining_documents(spark, tmp_path):
    clean = [(n, generate_text(150, n, 400)) for n in range(100, 200)]
    toxic = [
        (n, generate_text(150, n, 400) + " you stupid idiot") for n in range(200, 240)
    ]
    benchmark_item = generate_text(30, seed=999)
    injected = enumerate(
        [
            clean[0][1],
            clean[1][1] + " more",
            f"{generate_text(80, 5, 400)} {benchmark_item}",
        ],
        300,
    )
    labels = [(n, int(n >= 200)) for n in range(120, 230)]
    rows = [*EDGE_CASE_DOCUMENTS, *clean, *toxic, *injected]

    segments_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, spark, rows, labels, [(1, benchmark_item)])
    )
    packed_ids = [
        row.doc_id for row in segments_df.filter("start = 0").select("doc_id").collect()
    ]
    assert sorted(packed_ids, key=str) == sorted(
        dict(EDGE_CASE_DOCUMENTS + clean).keys() - {7}, key=str
    )


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, spark, [], [], [])).count()
        == 0
    )
