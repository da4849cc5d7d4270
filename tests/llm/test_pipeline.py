import corpus_pipeline
from marquee.sources.tables import read_table
from tests.llm.conftest import data_dir


def test_stages_keep_columns_and_narrow_the_corpus(spark):
    folder = data_dir("sf0.01")
    docs = read_table(spark, folder, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialized(stage(spark, docs, folder), "test-stage")
        assert docs.columns == columns
        sizes.append(docs.count())
        assert docs.select("doc_id").distinct().count() == sizes[-1]
    assert sizes == sorted(sizes, reverse=True) and sizes[1] < sizes[0] and sizes[4] > 0.5 * sizes[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == sizes[-1]


def test_odd_tables_pass_through(spark):
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0


def test_copies_of_documents_leave_no_short_lines(spark):
    text = "The only long line of this note.\nYours,\nAda"
    docs = spark.createDataFrame([(1, text, len(text)), (2, text, len(text))], "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()] == [(1, text, len(text))]
