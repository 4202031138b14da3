"""Conversations as training texts: budgeted windows with a mask for the loss.

Running sums of turn lengths cut a conversation into spans of whole turns, each in
reach of the token budget.  Every span becomes one text that opens with the system
turn and repeats the last turns before it as history; loss falls on assistant turns
only, and on each once, so what is repeated is masked.  Spans follow from sums alone,
so a very long conversation is cut by many tasks.

Turns stand between control strings.  Where a text itself has ``<|``, a backslash is put
between the two characters, and one more where there are some already, which can be
undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slocast.operators.sequence import running_sum
from slocast.sources.sinks import stored

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET_TOKENS, HISTORY_TOKENS = 2048, 256
BLOCK_TURNS = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token, and four tokens for the marks of a turn."""
    return (F.ceil(F.octet_length(text) / 4) + 4).cast("bigint")


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS,
                         tokens=estimated_tokens) -> DataFrame:
    """``conv_id, position, text, n_turns, n_repeated, n_tokens, loss``: one row per window.

    ``turns`` has ``conv_id, turn, role, text``; rows are put in order by turn, then role and
    text, and repeated rows are turns of their own.  ``position`` orders the windows of a
    conversation, the first ``n_repeated`` of a window's turns stand for context only, and
    ``loss`` has the stretches of characters to learn from.  The system turn is the first one,
    if its role is ``system``.  A window has more than ``budget`` tokens only if one turn and its
    context do, or the system turn takes most of it.  Null texts and roles are taken as
    empty, rows without a ``conv_id`` as one conversation.  In roles, line feeds and per cent signs are written ``%0A`` and ``%25``.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
                        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 62))).alias("turn"),
                        escape(role).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    rows = rows.withColumn("tokens", tokens(F.col("text")))
    rows = running_sum(rows, "conv", ["turn", "role", "text"], F.floor(F.col("turn") / BLOCK_TURNS),
                       {"upto": F.col("tokens")})
    rows = stored(rows.withColumn("start", F.col("upto") - F.col("tokens")), "turns")
    is_system = (F.col("start") == 0) & (F.col("role") == "system")
    system = rows.where(is_system).select("conv", F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))
    # Turns within one stretch of the budget form a span; a turn across its end is one by itself.
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(budget // 4))
    stretch = F.floor(F.col("start") / room)
    spans = rows.join(system.select("conv", "system_tokens"), "conv", "left").withColumn(
        "span", 2 * stretch + (F.floor((F.col("upto") - 1) / room) > stretch).cast("bigint")).drop("system_tokens")
    spans = stored(spans, "spans")
    following = Window.partitionBy("conv").orderBy("span")
    each = spans.groupBy("conv", "span").agg(F.min("start").alias("position"), F.max("upto").alias("end"))
    each = stored(each.withColumns({"next": F.lead("span").over(following)}), "span-bounds")
    turn = ["role", "text", "tokens", "start"]
    new = spans.select("conv", "span", *turn, F.lit(2).alias("part"))
    past = spans.where(~is_system).join(each, ["conv", "span"]) \
        .where(F.col("next").isNotNull() & (F.col("end") - F.col("start") <= history)) \
        .select("conv", F.col("next").alias("span"), *turn, F.lit(1).alias("part"))
    opening = each.where("position > 0").join(system, "conv").select(
        "conv", "span", F.lit("system").alias("role"), F.col("system").alias("text"),
        F.col("system_tokens").alias("tokens"), F.lit(0).cast("bigint").alias("start"), F.lit(0).alias("part"))
    said = new.unionByName(past).unionByName(opening)
    said = said.withColumn("said", F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END)))
    order = Window.partitionBy("conv", "span").orderBy("part", "start")
    said = said.withColumn("upto", F.sum(F.length("said")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.when((F.col("part") == 2) & (F.col("role") == "assistant"), F.struct(
        (F.col("upto") - F.length(F.lit(END)) - F.length("text")).alias("start"),
        (F.col("upto") - F.length(F.lit(END))).alias("end")))
    windows = said.withColumn("target", target).groupBy("conv", "span").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "start", "said"))), lambda x: x["said"]),
                     "").alias("text"),
        F.min(F.when(F.col("part") == 2, F.col("start"))).alias("position"), F.count("*").alias("n_turns"),
        F.count_if(F.col("part") < 2).alias("n_repeated"), F.sum("tokens").alias("n_tokens"),
        F.array_sort(F.collect_list("target")).alias("loss"))
    conv_id = F.when(F.col("conv") != "", F.col("conv")).cast(turns.schema["conv_id"].dataType)
    return windows.select(conv_id.alias("conv_id"), "position", "text", "n_turns", "n_repeated", "n_tokens", "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the new ones as ``role, text``, and ``targets``, the texts under the loss mask."""
    parts = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(parts, F.col("n_repeated").cast("int") + 1, (F.col("n_turns") - F.col("n_repeated")).cast("int"))

    def turn(part: Column) -> Column:
        body = F.substring(part, len(START) + 1, 1 << 30)
        role = F.substring_index(body, "\n", 1)
        plain = F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(plain.alias("role"),
                        unescape(F.substring(body, F.length(role) + 2, F.lit(1 << 30))).alias("text"))

    return windows.withColumns({
        "turns": F.transform(new, turn),
        "targets": F.transform("loss", lambda x: unescape(F.substring(
            F.col("text"), (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))))})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation says and what is learnt from it, read back from its windows, as digests."""
    read = read_windows(windows).select(
        "conv_id", "position", F.length("text").alias("formatted"), F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
        .alias("turns"), F.array_join("targets", "").alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("formatted").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("position", "turns", "loss"))).alias("parts"))
    loss = F.array_join("parts.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
