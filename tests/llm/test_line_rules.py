import re

from termtrends.llm.line_rules import clean_lines, keep_clean

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, places = WORD.findall(text or ""), {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_counts_match_brute_force(spark, tables_dir, odd_docs):
    texts = spark.read.parquet(f"{tables_dir}/documents.parquet").select("text").union(odd_docs.select("text"))
    for row in clean_lines(texts).collect():
        assert tuple(row[1:7]) == counts(row["row"]["text"])


def test_poor_lines_go_and_documents_that_lose_much(spark, words):
    good = "\n".join(words(i, 20) + "." for i in range(5))
    menu = "\nHome | News | About | Contact"
    docs = spark.createDataFrame([(1, good + menu), (2, good + menu * 40)], "doc_id long, text string")
    assert [tuple(row) for row in keep_clean(docs).collect()] == [(1, good)]


def test_odd_rows(odd_docs, no_docs):
    kept = keep_clean(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 4, 5, 5]
    assert keep_clean(no_docs).count() == 0
