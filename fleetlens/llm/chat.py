r"""Chat training texts: conversations cut into windows of a token budget.

Prefix sums of the turns' tokens place every turn in a span, so turns are never cut
and no turn waits for the one before.  A window is a span with the conversation's
system turn and as many of the preceding turns as the history budget allows.  Only
assistant turns of the span itself bear loss, so each is a target once.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line feed.  Inside roles and
texts ``\`` becomes ``\b``, ``<`` becomes ``\l`` and ``>`` becomes ``\g``, so no text can
end its turn or start another, and reading back gives exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
WORD = r"[^\x20\x09-\x0D]+"
# Tokens that a turn's markers take.
MARKERS = 4


# Characters that would read as markup, with what stands for them; the backslash is first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss_spans`` for each window of each conversation.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are empty.  Rows of a
    conversation follow ``turn``, then role and text; repeated rows are turns of their own.
    Tokens are words and four for the markers.  A window repeats the first turn, if it is a
    system turn, and up to ``history`` tokens of preceding turns: its first ``n_repeated``
    turns.  The rest of ``budget`` is for new turns; a longer turn has a window of its own,
    and so has every turn when the system turn leaves no rest.  ``loss_spans`` gives start and length, in characters of
    ``text``, of each target.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    conversation = Window.partitionBy("conv_id")
    tokens = F.regexp_count("text", F.lit(WORD)).cast("long") + MARKERS
    turns = (turns.withColumn("tokens", tokens)
             .withColumn("place", F.row_number().over(conversation.orderBy("turn", "role", "text")))
             .withColumn("end", F.sum("tokens").over(conversation.orderBy("place")))
             .withColumn("start", F.col("end") - F.col("tokens"))
             .withColumn("piece", F.struct("place", F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")).alias("head"),
                                           escaped(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("target"))))
    # Turns that start and end in one stretch of the room share a span; one that crosses stands alone.
    # A system turn takes its length from the room and lies before the first stretch.
    leads = F.first("role").over(conversation.orderBy("place")) == "system"
    lead = F.when(leads, F.first("tokens").over(conversation.orderBy("place"))).otherwise(0)
    turns = turns.withColumn("lead_tokens", lead)
    room = F.greatest(F.lit(budget - history) - F.col("lead_tokens"), F.lit(1))
    stretch = F.floor(F.greatest(F.col("start") - F.col("lead_tokens"), F.lit(0)) / room)
    crosses = (F.floor((F.col("end") - F.col("lead_tokens") - 1) / room) > stretch).cast("long")
    turns = (turns.withColumn("window", stretch * 2 + crosses)
             .withColumn("leader", F.when(leads, F.first("piece").over(conversation.orderBy("place"))))
             .withColumn("before", F.collect_list("piece").over(conversation.orderBy("start").rangeBetween(-history, -1))))
    windows = turns.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list("piece")).alias("own"), F.min_by("before", "place").alias("before"), F.first("leader").alias("leader"))
    repeated = F.expr("""
        concat(if(leader is not null and own[0].place > 1, array(leader), array()),
               filter(before, x -> leader is null or x.place > 1))""")
    windows = windows.withColumn("repeated", repeated)
    render = lambda pieces: F.array_join(F.transform(pieces, lambda x: F.concat(x["head"], x["body"], F.lit(END))), "")
    spans = F.expr(f"""
        aggregate(own, named_struct('at', length(lead), 'spans', cast(array() as array<struct<start:int,length:int>>)),
            (acc, x) -> named_struct(
                'at', acc.at + length(x.head) + length(x.body) + {len(END)},
                'spans', if(x.target, concat(acc.spans, array(named_struct('start', acc.at + length(x.head), 'length', length(x.body)))), acc.spans)),
            acc -> acc.spans)""")
    return (windows.withColumn("lead", render(F.col("repeated")))
            .select("conv_id", "window", F.concat("lead", render(F.col("own"))).alias("text"),
                    F.size("repeated").alias("n_repeated"), spans.alias("loss_spans")))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say: its turns once, and the text that bears loss.

    Gives digests rather than texts, to compare with the turns that went in: the SHA-256 of
    role, line feed, text and line feed of each turn, and that of all targets in a row.
    """
    turns = F.expr(f"slice(split(text, '{END[:-1]}\n'), n_repeated + 1, size(split(text, '{END[:-1]}\n')) - 1 - n_repeated)")
    role = lambda x: unescaped(F.substring_index(F.substring(x, 7, 1 << 30), ">", 1))
    body = lambda x: unescaped(F.substring_index(x, ">", -1))
    said = F.transform(turns, lambda x: F.concat(role(x), F.lit("\n"), body(x), F.lit("\n")))
    target = F.expr("transform(loss_spans, x -> substring(text, x.start + 1, x.length))")
    parts = windows.select("conv_id", "window", F.size(turns).alias("n"), F.array_join(said, "").alias("said"),
                           unescaped(F.array_join(target, "")).alias("target"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sort_array(F.collect_list(F.struct("window", "said", "target"))).alias("parts"),
        F.sum(F.length("target")).alias("loss_chars"), F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"), "loss_chars",
                        F.sha2(F.array_join("parts.target", ""), 256).alias("loss_sha256"), "formatted_chars")
