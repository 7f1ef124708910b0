from termtrends.llm.quotations import link_quotations

SCHEMA = "conv_id long, turn int, role string, text string, depth int"

# An invented discussion: two answers to the first message, one of them answered again.
TALK = [
    (1, 0, "ann", "Shall we meet\non Monday?\n\nAnn", 5),
    (1, 1, "bob", "Monday is fine.\n\nAnn wrote:\n> Shall we meet\n> on Monday?\n>\n> Ann", None),
    (1, 2, "cid", "> shall we MEET on\n> Monday? Ann\n\nI can't.", None),
    (1, 3, "ann", "Then Tuesday.\ncid wrote:\n> > Shall we meet\n> > on Monday?\n> \n> I can't.", None),
    (1, 4, "dan", "Something else.", None),
    (2, 0, "eve", "> Shall we meet\n> on Monday?\nNot known here.", None),
]


def test_replies_follow_what_they_quote(spark):
    found = [(row["row"]["conv_id"], row["root_turn"], row["depth"], row["row"]["turn"], row["answers_turn"], row["own_text"])
             for row in link_quotations(spark.createDataFrame(TALK, SCHEMA)).collect()]
    assert found == [
        (1, 0, 0, 0, None, TALK[0][3]), (1, 0, 1, 1, 0, "Monday is fine."), (1, 0, 1, 2, 0, "I can't."),
        (1, 0, 2, 3, 2, "Then Tuesday."), (1, 4, 0, 4, None, "Something else."), (2, 0, 0, 0, None, "Not known here.")]


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, 0, "a", "Same text.", 1), (1, 0, "a", "Same text.", 1), (1, None, "b", "> Same text.", 1),
            (1, 2, "b", "> Same text.", 1), (1, 3, None, "", 1), (1, 4, "c", "word " * 50_000 + "\n> Same text.", 1), (1, 5, "c", ">" * 5000, 1)]
    found = {row["row"]["turn"]: row for row in link_quotations(spark.createDataFrame(rows, SCHEMA)).where("row.conv_id = 1").collect()}
    assert link_quotations(spark.createDataFrame(rows, SCHEMA)).count() == 8
    assert found[2]["answers_turn"] == found[4]["answers_turn"] == 0 and found[2]["own_text"] == ""
    assert found[None]["answers_turn"] is None and found[4]["own_text"] == ("word " * 50_000).strip()
    assert link_quotations(spark.createDataFrame([], SCHEMA)).count() == 0
