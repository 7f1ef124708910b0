from termtrends.llm.line_spread import drop_wide_lines, without_wide_lines


def test_lines_on_ten_sites_stay_in_the_first_document(spark):
    wide, narrow = "A line that ten sites share.", "A line that nine sites share."
    rows = [(i, f"Own text of page number {i}.\n{wide}\n{narrow if i else 'Other text.'}", f"site{i}") for i in range(10)]
    rows.append((10, wide, "site3"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {row["doc_id"]: row["text"] for row in drop_wide_lines(docs).collect()}
    assert texts == {0: rows[0][1]} | {i: f"Own text of page number {i}.\n{narrow}" for i in range(1, 10)}


def test_near_the_threshold_counts_are_exact(spark):
    rows = [(100 * n + i, f"This line is on {n} sites.", f"site{i}") for n in range(5, 16) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert drop_wide_lines(docs).count() == sum(n if n < 10 else 1 for n in range(5, 16))


def test_short_lines_count_like_any_other(spark):
    rows = [(i, f"Own text of page number {i}.\n\nMenu\n|", f"site{i}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {row["doc_id"]: row["text"] for row in drop_wide_lines(docs).collect()}
    assert texts == {0: rows[0][1]} | {i: f"Own text of page number {i}.\n" for i in range(1, 10)}


def test_odd_rows(odd_docs, no_docs):
    cleaned = without_wide_lines(odd_docs)
    assert cleaned.count() == 9
    assert all(row["clean_text"] == row["row"]["text"] for row in cleaned.collect())
    assert drop_wide_lines(odd_docs).columns == odd_docs.columns
    assert drop_wide_lines(no_docs).count() == 0
