from syncledger.llm.id_filter import probably_among


def test_no_wanted_row_is_lost_and_few_others_stay(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 5) as doc_id", "cast(id as string) as text")
    ids = spark.range(0, 20_000, 7).selectExpr("id as doc_id")
    kept = probably_among(rows, "doc_id", ids)
    assert kept.columns == rows.columns
    assert kept.join(ids, "doc_id").count() == ids.count()
    assert kept.count() < ids.count() + 20
    assert probably_among(rows, "doc_id", ids.limit(0)).count() == 0
