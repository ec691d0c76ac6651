from litlode.operators.similar_articles import related_articles


def test_retries_search_for_articles_without_initial_matches(spark):
    # Synthetic article pairs: each pair shares two of its eight distinct terms and none with any other article.
    positions_df = spark.range(20_000).selectExpr(
        "id", "explode(sequence(0, 4)) AS place"
    )
    term_expr = "if(place < 2, 'shared ' || (id div 2), 'own ' || id) || ' ' || place"
    related = related_articles(
        positions_df.selectExpr("string(id) AS path", f"{term_expr} AS term")
    ).collect()
    assert len(related) == 20_000
    assert set(related) == {(str(i), 1, str(i ^ 1), 0.25) for i in range(20_000)}
