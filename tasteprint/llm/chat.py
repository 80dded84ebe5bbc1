"""Format conversations as training windows within a token budget (DataFrame operations only).

A conversation longer than the budget is split at turns: prefix sums of the
turns' tokens say which window a turn belongs to.  Each window begins with the
conversation's system turn and a limited stretch of the turns before it, both
for context only; the loss mask covers assistant texts once, in the window
where they are new.

Turns are written as ``<|im_start|>role``, a line end, the text and ``<|im_end|>``.
Inside roles and texts, ``<|`` becomes ``<\\|`` and a backslash is doubled, so no
text can open or close a turn and the original can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
#: What marking a turn costs in tokens.
TURN_TOKENS = 5
START, END = "<|im_start|>", "<|im_end|>"
#: A marked turn: its role, then its text.
TURN = r"(?s)<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n"


def escaped(text: Column) -> Column:
    """The text with control strings made harmless."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text: words count one for each six letters begun, other signs and line ends one each."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,6}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]|\n"))


def chat_windows(
    conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None
) -> DataFrame:
    """``(conv_id, window, text, n_context, n_new, loss)``, one row for each training window.

    ``text`` is the formatted window, whose first ``n_context`` turns repeat
    earlier ones.  ``loss`` lists the stretches of ``text`` to learn from, as
    ``start`` (from 0) and ``length`` in characters.  A window exceeds the budget
    only if its system turn or a single turn leaves no room.

    Turns are taken by ``turn``, then role and text; repeated rows are separate
    turns.  Null roles and texts are empty.  Rows without a ``conv_id`` form one
    conversation.  ``tokens`` may name a column with exact token counts of the texts.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.coalesce(tokens, F.lit(0)) if tokens else estimated_tokens(text)
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turns = conversations.select(
        "conv_id",
        F.struct("turn", "role", "text").alias("at"),
        (F.coalesce("role", F.lit("")) == "assistant").alias("learn"),
        (F.coalesce("role", F.lit("")) == "system").alias("system"),
        (size + TURN_TOKENS).cast("long").alias("tokens"),
        F.length(head).alias("head"),
        F.length(escaped(text)).alias("body"),
        F.concat(head, escaped(text), F.lit(END + "\n")).alias("marked"),
    )
    order = Window.partitionBy("conv_id").orderBy("at")
    first = F.first(F.struct("system", "tokens", "marked")).over(order)
    turns = (
        turns.withColumn("number", F.row_number().over(order))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("before", F.coalesce("before", F.lit(0)))
        .withColumn("opening", F.when(first["system"], first))
    )
    # Blocks of half the room: a window's turns begin in one block, and none but the last can reach beyond it.
    room = F.greatest(F.lit(budget - history) - F.coalesce("opening.tokens", F.lit(0)), F.lit(2))
    half = F.floor(room / 2)
    large = (F.col("tokens") > half).cast("long")
    turns = turns.withColumn("large", F.sum(large).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    turns = turns.withColumn("span", F.struct("large", F.col("large") - large, F.floor(F.col("before") / half)))
    # What came up to ``history`` tokens before a turn; windows use it for their first turn.
    recent = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history, -1)
    earlier = F.collect_list(F.struct("number", "system", "marked")).over(recent)
    opens = F.coalesce(F.lag("span").over(order) != F.col("span"), F.lit(True))
    turns = turns.withColumn("earlier", F.when(opens, earlier))

    new = F.sort_array(F.collect_list(F.struct("number", "marked", "learn", "head", "body", "earlier", "opening")))
    spans = turns.groupBy("conv_id", "span").agg(new.alias("new"))
    start = F.col("new")[0]
    history_turns = F.filter(F.coalesce(start["earlier"], F.array()), lambda t: (t["number"] > 1) | ~t["system"])
    opening = F.when((start["number"] > 1) & start["opening"].isNotNull(), F.array(start["opening"]["marked"]))
    context = F.concat(F.coalesce(opening, F.array().cast("array<string>")), F.transform(history_turns, lambda t: t["marked"]))
    spans = spans.withColumn("context", context).withColumn("first", start["number"])
    shape = "struct<at: int, loss: array<struct<start: int, length: int>>>"
    begin = F.struct(F.length(F.array_join("context", "")).alias("at"), F.array().alias("loss")).cast(shape)

    def walk(state: Column, turn: Column) -> Column:
        piece = F.array(F.struct((state["at"] + turn["head"]).alias("start"), turn["body"].alias("length")))
        loss = F.when(turn["learn"], F.concat(state["loss"], piece)).otherwise(state["loss"])
        return F.struct((state["at"] + F.length(turn["marked"])).alias("at"), loss.alias("loss")).cast(shape)

    return spans.select(
        "conv_id",
        F.row_number().over(Window.partitionBy("conv_id").orderBy("first")).alias("window"),
        F.array_join(F.concat("context", F.transform("new", lambda t: t["marked"])), "").alias("text"),
        F.size("context").alias("n_context"),
        F.size("new").alias("n_new"),
        F.aggregate("new", begin, walk, lambda s: s["loss"]).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, read from their text and loss mask alone.

    ``conv_id, n_turns, turns`` (role, line end, text, line end for each new turn)
    ``, learned`` (all text under the mask) ``, formatted_chars``.
    """
    whole = F.regexp_extract_all("text", F.lit(TURN), F.lit(0))
    new = F.slice(whole, F.col("n_context") + 1, F.greatest(F.size(whole) - F.col("n_context"), F.lit(0)))
    plain = F.transform(
        new,
        lambda t: F.concat(
            unescaped(F.regexp_extract(t, TURN, 1)), F.lit("\n"), unescaped(F.regexp_extract(t, TURN, 2)), F.lit("\n")
        ),
    )
    learned = F.transform("loss", lambda x: unescaped(F.substring("text", x["start"] + 1, x["length"])))
    parts = windows.select(
        "conv_id",
        F.struct(
            "window", F.size(new).alias("n"), F.array_join(plain, "").alias("turns"), F.array_join(learned, "").alias("learned")
        ).alias("part"),
        F.length("text").alias("chars"),
    )
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("chars"))
    return whole.select(
        "conv_id",
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: p["turns"]), "").alias("turns"),
        F.array_join(F.transform("parts", lambda p: p["learned"]), "").alias("learned"),
        F.col("chars").alias("formatted_chars"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the result."""
    back = read_back(chat_windows(conversations))
    return back.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
