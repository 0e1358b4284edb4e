"""Reply cleaning, strict formats, lenient decisions and proposals on made-up model replies."""

import pytest

from brewchain.operators import replies

# Made-up replies for the test: (format, text, strict answer, several numbers).
STRICT = [
    ("number", "120 or 130", "120", True),
    ("number", "-5", "5", False),
    ("number", "12.5", "12", True),
    ("number", "none", None, False),
    ("number", "maybe ２５０", "２５０", False),
    ("yes_no", "YES", "yes", False),
    ("yes_no", "Not now", "no", False),
    ("yes_no", "Yes, I know", None, False),
    ("yes_no_number", "50", "50", False),
    ("yes_no_number", "Yes, 50", None, False),
    ("yes_no_number", "50 now", None, False),
    ("contract", "Flexible, 150, 8, 750.5", "Flexible, 150, 8, 750.5", False),
    ("contract", "fixed,100.5,10,500", None, False),
    ("contract", "spot,1,1,1", None, False),
    ("contract", "fixed,1,2,3\nthanks", None, False),
    ("option_123", "2", "2", False),
    ("option_123", "1 or 2", None, False),
    ("option_123", "the second one", "1", False),
    ("option_12", "two", "2", False),
    ("option_12", "3", None, False),
    ("accept_reject_counter", "reject and counter", "counter", False),
    ("accept_reject_counter", "accept or reject", None, False),
    ("raw", "   \t ", None, False),
    ("raw", " **fine** ", "fine", False),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [(i, i, 1, fmt, text) for i, (fmt, text, _, _) in enumerate(STRICT)]
    df = spark.createDataFrame(rows, "reply_id long, request_id long, attempt long, format_type string, reply_text string")
    return replies.clean_replies(df)


def test_cleaning(spark):
    df = spark.createDataFrame([(1, 1, 1, "raw", "**Yes**"), (2, 2, 1, "raw", "one_time"), (3, 3, 1, "raw", "　 ~x~ \n")],
                               "reply_id long, request_id long, attempt long, format_type string, reply_text string")
    got = {r["reply_id"]: r["clean_text"] for r in replies.clean_replies(df).collect()}
    assert got == {1: "Yes", 2: "onetime", 3: "x"}
    twice = replies.clean_replies(replies.clean_replies(df).withColumnRenamed("clean_text", "reply_text"))
    assert {r["reply_id"]: r["clean_text"] for r in twice.collect()} == got


def test_strict_formats(cleaned):
    got = {r["reply_id"]: (r["answer"], r["several_numbers"]) for r in replies.validate_replies(cleaned).collect()}
    assert got == {i: (answer, several) for i, (_, _, answer, several) in enumerate(STRICT)}


def test_lenient_decisions(spark):
    rows = [(1, "accept_reject_counter", "I cannot accept"), (2, "option_123", "2 or 3"), (3, "yes_no_number", " -40 "),
            (4, "yes_no_number", "maybe"), (5, "option_12", "2"), (6, "yes_no", "nope"), (7, "number", "5")]
    df = spark.createDataFrame([(i, i, 1, f, t) for i, f, t in rows],
                               "reply_id long, request_id long, attempt long, format_type string, reply_text string")
    got = {r["reply_id"]: (r["decision"], r["amount"]) for r in replies.classify_decisions(replies.clean_replies(df)).collect()}
    assert got == {1: ("accept", None), 2: ("propose_cancellation", None), 3: ("counter_offer", -40), 4: ("no_deal", None),
                   5: ("break", None), 6: ("no", None), 7: (None, None)}


def test_proposals(spark):
    rows = [(1, "fixed,100,10"), (2, "spot,x,1,1"), (3, "spot,1,1,1"), (4, " Flexible , -150, 8, 7.5e2 "), (5, "fixed,1,1,inf")]
    df = spark.createDataFrame([(i, i, 1, "contract", t) for i, t in rows],
                               "reply_id long, request_id long, attempt long, format_type string, reply_text string")
    got = {r["reply_id"]: (r["status"], r["contract_type"], r["amount"], r["length"], r["fine"])
           for r in replies.extract_proposals(replies.clean_replies(df)).collect()}
    assert got[1][0] == "wrong_field_count" and got[2][0] == "bad_number" and got[3][0] == "unknown_type"
    assert got[4] == ("ok", "flexible", -150, 8, 750.0)
    assert got[5][0] == "ok" and got[5][4] == float("inf")


def test_retry_rescues(spark):
    rows = [(1, "r", 1, "Retail", 10, 1, "yes_no", "maybe"), (2, "r", 1, "Retail", 10, 2, "yes_no", "yes"),
            (3, "r", 1, "Retail", 11, 1, "number", "none"), (4, "r", 1, "Retail", 11, 2, "number", "none"),
            (5, "r", 1, "Retail", 11, 3, "number", "7")]
    df = spark.createDataFrame(rows, "reply_id long, run_id string, round long, company string, request_id long, "
                                     "attempt long, format_type string, reply_text string")
    validated = replies.validate_replies(replies.clean_replies(df))
    got = {r["request_id"]: (r["attempts_seen"], r["attempts_used"], r["answer"]) for r in replies.resolve_attempts(validated, df).collect()}
    assert got == {10: (2, 2, "yes"), 11: (2, 2, None)}


def test_timestamp_with_a_trailing_newline_is_invalid(spark):
    from brewchain.functions.text import valid_timestamp

    texts = spark.createDataFrame([("2026-01-02T03:04:05",), ("2026-01-02T03:04:05\n",)], "ts string")
    assert [r[0] is None for r in texts.select(valid_timestamp(texts["ts"])).collect()] == [False, True]
