"""Agent replies: cleaning, strict format checks, retries, the lenient decision rules and
contract proposals, all as column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewchain.functions.text import FLOAT_PATTERN, INTEGER_PATTERN, ascii_digits, parse_integer, py_strip

# Markdown marks the game strips from every reply: asterisks, backticks, hashes, underscores, tildes.
MARKDOWN_MARKS = "*`#_~"

# A run of decimal digits of any script.
DIGIT_RUN = r"\p{Nd}+"

# How many attempts the game makes per formatted question (one retry).
MAX_ATTEMPTS = 2


def clean_replies(agent_replies: DataFrame) -> DataFrame:
    """Reply text with markdown marks removed and surrounding white space stripped."""
    return agent_replies.select(
        "reply_id", "request_id", "attempt", "format_type",
        py_strip(F.translate("reply_text", MARKDOWN_MARKS, "")).alias("clean_text"),
    )


def _has(text: Column, word: str) -> Column:
    return F.coalesce(text.contains(word), F.lit(False))


def validate_replies(cleaned: DataFrame) -> DataFrame:
    """Strictly check each cleaned reply against its format; the answer, or null when it does
    not conform."""
    t = F.col("clean_text")
    lt = F.lower(t)
    runs = F.regexp_count(t, F.lit(DIGIT_RUN))
    first_run = F.nullif(F.regexp_extract(t, f"({DIGIT_RUN})", 1), F.lit(""))
    has_digit = F.coalesce(runs > 0, F.lit(False))
    yes, no = _has(lt, "yes"), _has(lt, "no")

    yes_no = F.when(yes & ~no, F.lit("yes")).when(no & ~yes, F.lit("no"))
    yes_no_number = (
        F.when(yes & ~no & ~has_digit, F.lit("yes"))
        .when(no & ~yes & ~has_digit, F.lit("no"))
        .when(has_digit & ~yes & ~no, first_run)
    )
    s = py_strip(t)
    parts = F.split(s, ",", -1)

    def part(i: int) -> Column:
        return py_strip(F.try_element_at(parts, F.lit(i)))

    contract_ok = (
        ~s.contains("\n")
        & (F.size(parts) == 4)
        & F.lower(part(1)).isin("fixed", "flexible")
        & part(2).rlike(INTEGER_PATTERN)
        & part(3).rlike(INTEGER_PATTERN)
        & part(4).rlike(FLOAT_PATTERN)
    )
    d1, d2, d3 = _has(t, "1"), _has(t, "2"), _has(t, "3")
    one = _has(lt, "one") | _has(lt, "first")
    two = _has(lt, "two") | _has(lt, "second")
    three = _has(lt, "three") | _has(lt, "third")
    option_123 = (
        F.when(d1 & ~d2 & ~d3, F.lit("1")).when(d2 & ~d1 & ~d3, F.lit("2")).when(d3 & ~d1 & ~d2, F.lit("3"))
        .when(one, F.lit("1")).when(two, F.lit("2")).when(three, F.lit("3"))
    )
    option_12 = F.when(d1 & ~d2, F.lit("1")).when(d2 & ~d1, F.lit("2")).when(one, F.lit("1")).when(two, F.lit("2"))
    acc, rej, cnt = _has(lt, "accept"), _has(lt, "reject"), _has(lt, "counter")
    arc = F.when(acc & ~rej & ~cnt, F.lit("accept")).when(rej & ~acc & ~cnt, F.lit("reject")).when(cnt, F.lit("counter"))
    raw = F.when(s != "", s)

    fmt = F.col("format_type")
    answer = (
        F.when(fmt == "number", first_run)
        .when(fmt == "yes_no", yes_no)
        .when(fmt == "yes_no_number", yes_no_number)
        .when(fmt == "contract", F.when(contract_ok, s))
        .when(fmt == "option_123", option_123)
        .when(fmt == "option_12", option_12)
        .when(fmt == "accept_reject_counter", arc)
        .when(fmt == "raw", raw)
    )
    numeric_answer = (fmt == "number") | ((fmt == "yes_no_number") & has_digit & ~yes & ~no)
    return cleaned.select(
        "reply_id", "format_type",
        answer.alias("answer"),
        answer.isNotNull().alias("valid"),
        F.coalesce(numeric_answer & (runs > 1), F.lit(False)).alias("several_numbers"),
    )


def resolve_attempts(validated: DataFrame, agent_replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The answer the game takes per request: the first valid attempt within the retry limit."""
    d = agent_replies.select("reply_id", "request_id", "run_id", "company", "attempt").join(
        validated.select("reply_id", "format_type", "answer", "valid"), "reply_id", "inner"
    )
    counted = (F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts)
    good = counted & F.col("valid")
    g = d.groupBy("request_id").agg(
        F.min_by(F.struct("run_id", "company", "format_type"), F.col("attempt")).alias("_first"),
        F.count_if(counted).alias("attempts_seen"),
        F.min(F.when(good, F.col("attempt"))).alias("_used"),
        F.min_by("answer", F.when(good, F.col("attempt"))).alias("answer"),
    )
    return g.select(
        "request_id",
        F.col("_first.run_id").alias("run_id"),
        F.col("_first.company").alias("company"),
        F.col("_first.format_type").alias("format_type"),
        F.col("attempts_seen").cast("long").alias("attempts_seen"),
        F.coalesce(F.col("_used"), F.col("attempts_seen")).cast("long").alias("attempts_used"),
        "answer",
        F.col("answer").isNotNull().alias("resolved"),
    )


def classify_decisions(cleaned: DataFrame) -> DataFrame:
    """The lenient substring rules the game applies to replies; first match wins."""
    t = F.col("clean_text")
    lt = F.lower(t)
    whole_int = parse_integer(t)
    fmt = F.col("format_type")
    decision = (
        F.when(fmt == "yes_no", F.when(_has(lt, "yes"), F.lit("yes")).otherwise(F.lit("no")))
        .when(
            fmt == "accept_reject_counter",
            F.when(_has(lt, "accept"), F.lit("accept")).when(_has(lt, "counter"), F.lit("counter")).otherwise(F.lit("reject")),
        )
        .when(
            fmt == "yes_no_number",
            F.when(_has(lt, "yes"), F.lit("yes"))
            .when(_has(lt, "no"), F.lit("no"))
            .when(whole_int.isNotNull(), F.lit("counter_offer"))
            .otherwise(F.lit("no_deal")),
        )
        .when(
            fmt == "option_123",
            F.when(_has(t, "3"), F.lit("propose_cancellation")).when(_has(t, "2"), F.lit("break")).otherwise(F.lit("partial_delivery")),
        )
        .when(fmt == "option_12", F.when(_has(t, "2"), F.lit("break")).otherwise(F.lit("partial_delivery")))
    )
    return cleaned.select(
        "reply_id", "format_type", decision.alias("decision"), whole_int.alias("_n")
    ).select(
        "reply_id", "format_type", "decision",
        F.when(F.col("decision") == "counter_offer", F.col("_n")).alias("amount"),
    )


def extract_proposals(cleaned: DataFrame) -> DataFrame:
    """Contract proposals ``type,amount,length,fine`` parsed into typed fields with a status."""
    parts = F.split(F.col("clean_text"), ",", -1)

    def part(i: int) -> Column:
        return py_strip(F.try_element_at(parts, F.lit(i)))

    ints_ok = part(2).rlike(INTEGER_PATTERN) & part(3).rlike(INTEGER_PATTERN)
    fine_ok = part(4).rlike(FLOAT_PATTERN)
    kind = F.lower(part(1))
    status = (
        F.when(F.size(parts) != 4, F.lit("wrong_field_count"))
        .when(~(ints_ok & fine_ok), F.lit("bad_number"))
        .when(~kind.isin("fixed", "flexible"), F.lit("unknown_type"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    return (
        cleaned.filter(F.col("format_type") == "contract")
        .select("reply_id", status.alias("status"), kind.alias("_k"), part(2).alias("_a"), part(3).alias("_l"), part(4).alias("_f"))
        .select(
            "reply_id", "status",
            F.when(ok, F.col("_k")).alias("contract_type"),
            F.when(ok, ascii_digits(F.col("_a")).try_cast("bigint")).alias("amount"),
            F.when(ok, ascii_digits(F.col("_l")).try_cast("bigint")).alias("length"),
            F.when(ok, ascii_digits(F.col("_f")).try_cast("double")).alias("fine"),
        )
    )


def reply_validity_by_model(resolved: DataFrame, settings: DataFrame) -> DataFrame:
    """Per provider, model and format: requests, first-try valid, rescued by the retry, failed."""
    roles = settings.select("run_id", F.lower("role").alias("_role"), "api_type", "model")
    pairs = resolved.withColumn("_role", F.lower("company")).join(roles, ["run_id", "_role"], "inner")
    g = pairs.groupBy("api_type", "model", "format_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("resolved") & (F.col("attempts_used") == 1)).alias("first_try_valid"),
        F.count_if(F.col("resolved") & (F.col("attempts_used") == 2)).alias("rescued"),
        F.count_if(~F.col("resolved")).alias("failed"),
    )
    return g.select(
        "api_type", "model", "format_type",
        *[F.col(c).cast("long").alias(c) for c in ("requests", "first_try_valid", "rescued", "failed")],
        ((F.col("first_try_valid") + F.col("rescued")) / F.col("requests")).alias("valid_share"),
    )
