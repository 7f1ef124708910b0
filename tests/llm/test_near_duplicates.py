import re
from collections import Counter, defaultdict

from termtrends.llm.near_duplicates import near_duplicate_classes, one_of_each


def shingles(text):
    words = re.sub(r"[!-/:-@\[-`{-~]", "", (text or "").lower()).split()
    return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_all_similar_pairs_share_a_class(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    classes = {row["doc_id"]: row["class_id"] for row in near_duplicate_classes(docs).collect()}
    sets, holders, pairs = {row["doc_id"]: shingles(row["text"]) for row in docs.collect()}, defaultdict(list), 0
    for doc, found in sets.items():
        for other, both in Counter(o for s in found for o in holders[s]).items():
            if both >= 0.8 * (len(found) + len(sets[other]) - both):
                pairs += 1
                assert classes[doc] == classes[other]
        for s in found:
            holders[s].append(doc)
    assert pairs > 5


def test_large_groups_of_copies_are_one_class(spark, words):
    base = words(1, 120).split()
    rows = [(i, " ".join(base[:i % 120] + [f"new{i}"] + base[i % 120 + 1:])) for i in range(300)]
    rows += [(1000 + i, words(50 + i, 60)) for i in range(20)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["class_id"] for row in found if row["doc_id"] < 1000} == {0}
    assert sum(row["keep"] for row in found) == 21


def test_a_passage_repeated_many_times_does_not_hide_a_copy(spark, words):
    passage, rest = words(1, 12), words(2, 600)
    texts = [f"{passage} {rest}", " ".join([passage] * 80 + [rest]), " ".join([passage] * 79 + [words(3, 20)]), words(4, 600)]
    first, second = map(shingles, texts[:2])
    assert len(first & second) / len(first | second) > 0.8
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == {0: 0, 1: 0, 2: 2, 3: 3}


def test_pairs_among_many_pages_of_one_template_are_found(spark, words):
    # Made-up pages: any two are 78 % alike, and the two of a pair share two more words, which makes them 82 % alike.
    base, rows = words(1, 400).split(), []
    for i in range(400):
        page = list(base)
        for k in range(10):
            page[20 + 40 * k] = f"pair{i // 2}x{k}" if k < 2 else f"page{i}x{k}"
        rows.append((i, " ".join(page)))
    sets = [shingles(text) for _, text in rows[:3]]
    alike = [len(sets[0] & other) / len(sets[0] | other) for other in sets[1:]]
    assert alike[0] > 0.8 > alike[1]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == {i: i - i % 2 for i in range(400)}


def test_odd_rows(odd_docs, no_docs):
    assert near_duplicate_classes(odd_docs).count() == 9
    kept = one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 0, 1, 2, 3, 4, 5, 7]
    assert one_of_each(no_docs).count() == 0
