"""Quotes lead back to their messages; the messages are made up for the test."""

from quarry.llm.quote_links import link_quotes

COLUMNS = "conv_id long, turn int, role string, text string, thread string"


def test_orders_replies_and_removes_quotes(spark):
    rows = [
        (1, 0, "user", "Hello  there. How are\nyou today?"),
        (1, 1, "bot", "On Monday, a user wrote:\n> hello there. How\n> are you today?\n\nFine"),
        (1, 2, "user", ">> Hello there.\n> Fine\nBye"),
        (1, 3, "user", "Another matter"),
        (1, 4, "bot", "> > Hello there.\nOnly the nested quote is left"),
        (1, 5, None, "> Nobody said this\nSo it opens a thread"),
        (1, 6, "bot", "> Another matter"),
        (2, 0, "user", None),
        (2, 1, "bot", ""),
        (2, 2, "bot", "> Fine\nfrom another conversation"),
        (None, 3, "bot", "> Fine"),
        (3, None, "bot", "> Fine\nwithout a turn"),
    ]
    found = link_quotes(spark.createDataFrame([(*r, "clash") for r in rows], COLUMNS)).collect()
    got = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.text) for r in found}
    assert len(found) == len(rows)
    assert got == {
        (1, 0): (0, 0, None, "Hello  there. How are\nyou today?"),
        (1, 1): (0, 1, 0, "Fine"),
        (1, 2): (0, 2, 1, "Bye"),
        (1, 3): (3, 0, None, "Another matter"),
        (1, 4): (0, 2, 1, "Only the nested quote is left"),
        (1, 5): (5, 0, None, "> Nobody said this\nSo it opens a thread"),
        (1, 6): (3, 1, 3, ""),
        (2, 0): (0, 0, None, None),
        (2, 1): (1, 0, None, ""),
        (2, 2): (2, 0, None, "> Fine\nfrom another conversation"),
        (None, 3): (3, 0, None, "> Fine"),
        (3, None): (None, 0, None, "> Fine\nwithout a turn"),
    }


def test_long_chains_and_repeated_rows(spark):
    rows = [(7, t, "user", f"> message {t - 1}\nmessage {t}", "") for t in range(40)]
    found = link_quotes(spark.createDataFrame(rows + rows[5:6], COLUMNS)).collect()
    assert sorted((r.turn, r.thread, r.depth) for r in found) == sorted((t, 0, t) for t in [*range(40), 5])
    # nobody wrote "message -1", so the first message keeps it
    assert {r.text for r in found} == {rows[0][3], *(f"message {t}" for t in range(1, 40))}


def test_no_messages(spark):
    assert link_quotes(spark.createDataFrame([], COLUMNS)).count() == 0


def test_keeps_what_nobody_quoted_and_links_to_the_latest(spark):
    rows = [
        (1, 0, "user", "How do I list files?"),
        (1, 1, "bot", "Yes.\nTry this:\n>>> import os\n>>> os.listdir()"),
        (1, 2, "user", "> How do I list files?\n>\n> Nobody asked that.\nNo"),
        (1, 3, "bot", "Yes."),
        (1, 4, "user", "> Yes.\nGood"),
        (1, 5, "bot", "> Good\n" + "> long quote. " * 20_000),
    ]
    found = link_quotes(spark.createDataFrame([(*r, "clash") for r in rows], COLUMNS)).collect()
    got = {r.turn: (r.reply_to, r.text) for r in found}
    assert got[1] == (None, rows[1][3])
    assert got[2] == (0, "> Nobody asked that.\nNo")
    assert got[4] == (3, "Good")
    assert got[5][0] == 4 and len(got[5][1]) > 200_000
