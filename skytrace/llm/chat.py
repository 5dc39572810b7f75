"""Conversations as training windows of a limited number of tokens.

A long conversation is cut between turns. The running sum of its turns' tokens
tells each turn its window without looking at the others: turns that begin in
the same half of the room form one window, and a turn longer than that half has
a window of its own. So no window of several turns exceeds the budget. Every
window after the first repeats the system turn and the last turns before it, as
far as they fit the share for history. What was learned in an earlier window is
not learned again: only the assistant's texts among a window's new turns are
targets.

A formatted turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. Texts that hold such marks themselves are escaped and can be
read back exactly.

Everything is a built-in function. The turns of a conversation meet in one task,
sorted, and are spilled to disk where they are many; windows are then made and
read back without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 512
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
SYSTEM, LEARNED_ROLE = "system", "assistant"
#: Tokens that the marks and the role of a turn take.
TURN_OVERHEAD = 5
#: Pieces of text that take about a token each.
_PIECE = r" ?\p{L}{1,4}| ?\p{N}{1,3}| ?[^\s\p{L}\p{N}]{1,2}|\s+"


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a subword tokenizer makes of a text, from the lengths of its words."""
    return F.regexp_count(text, F.lit(_PIECE)).cast("long")


def escaped(text: Column) -> Column:
    """``text`` without the opening ``<|`` of a mark: a backslash is put between, and one more where some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")
    role = lambda turn: F.substring_index(turn, "\n", 1)
    return F.transform(
        turns,
        lambda turn: F.struct(
            F.url_decode(F.substring(role(turn), F.lit(len(TURN_START) + 1), F.char_length(turn))).alias("role"),
            unescaped(F.substring(turn, F.char_length(role(turn)) + 2, F.char_length(turn))).alias("text"),
        ),
    )


def new_turns(windows: DataFrame) -> Column:
    """The turns that a window is the first to hold."""
    return read_turns(F.substring(windows["text"], windows["repeated"] + 1, F.char_length(windows["text"])))


def learned_texts(windows: DataFrame) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return F.transform(windows["targets"], lambda t: unescaped(F.substring(windows["text"], t["start"] + 1, t["end"] - t["start"])))


def format_conversations(
    turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None
) -> DataFrame:
    """Training windows ``conv_id, window, text, repeated, targets, tokens`` of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``window`` rises within a conversation, with gaps. ``repeated`` is how many
    characters at the start of ``text`` repeat earlier turns. ``targets`` is
    the loss mask: the ``start`` and ``end`` of every text to learn, in
    characters. ``tokens`` counts a turn's text and defaults to
    :func:`estimated_tokens`.

    Null texts and roles count as empty. Turns without a number come first;
    turns with equal numbers all stay, ordered by role and text. A turn that
    exceeds the budget alone is kept whole, without history. An empty table
    gives no windows.
    """
    texts = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    texts = texts.withColumn("tokens", (estimated_tokens(F.col("text")) if tokens is None else tokens) + TURN_OVERHEAD)

    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    marked = F.concat("head", escaped(F.col("text")), F.lit(TURN_END))
    placed = (
        texts.withColumn("place", F.row_number().over(in_order))
        .withColumn("head", head)
        .withColumn("marked", marked)
        .withColumn("length", F.char_length("marked"))
        .withColumns({c: F.coalesce(F.sum(of).over(so_far), F.lit(0)) for c, of in (("tokens_before", "tokens"), ("length_before", "length"))})
        .withColumn("is_system", (F.col("place") == 1) & (F.col("role") == SYSTEM))
    )

    first = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.first(F.struct(F.when(F.col("is_system"), F.col("tokens")).alias("tokens"), F.when(F.col("is_system"), F.col("marked")).alias("marked")))
    placed = placed.withColumn("system", system.over(first))
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    room = F.greatest(budget - history - system_tokens, F.lit(budget // 4))
    large = F.col("tokens") > F.col("half")
    own = F.floor((F.col("tokens_before") - system_tokens) / F.col("half")) * 2 + large.cast("int")
    placed = placed.withColumn("half", F.floor(room / 2)).withColumn("own", own)
    window = F.when(F.col("is_system"), F.coalesce(F.lead("own").over(in_order), F.lit(0))).otherwise(F.col("own"))
    placed = placed.withColumn("window", window.cast("long"))
    begins = ~F.col("window").eqNullSafe(F.lag("window").over(in_order))
    placed = placed.withColumn("begins", begins & (F.col("tokens") <= 2 * F.col("half")))

    soon = conversation.orderBy("tokens_before").rangeBetween(1, history)
    later = F.collect_list(F.when(F.col("begins"), F.col("window"))).over(soon)
    later = F.when(F.col("is_system"), F.array().cast("array<long>")).otherwise(later)
    entry = lambda window, new: F.struct(window.alias("window"), F.lit(new).alias("new"))
    entries = F.concat(F.array(entry(F.col("window"), True)), F.transform("later", lambda w: entry(w, False)))
    members = placed.withColumn("later", later).select("*", F.explode(entries).alias("entry"))
    members = members.drop("window").select("*", "entry.*")

    is_new = F.col("new")
    member = F.struct("place", "marked", "new", "role", "length_before", "length", F.char_length("head").alias("head"))
    windows = members.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(member)).alias("members"),
        F.max(F.when(~F.col("is_system"), F.col("system.marked"))).alias("system"),
        F.max(is_new & F.col("is_system")).alias("holds_system"),
        F.min(F.when(is_new, F.col("length_before"))).alias("first_at"),
        F.sum(F.when(~is_new, F.col("length")).otherwise(0)).alias("history"),
        F.sum("tokens").alias("tokens"),
        F.max(system_tokens).alias("system_tokens"),
    )
    prefix = F.when(F.col("holds_system") | F.col("system").isNull(), F.lit("")).otherwise(F.col("system"))
    windows = windows.withColumn("prefix", prefix).withColumn("repeated", (F.char_length("prefix") + F.col("history")).cast("int"))
    learned = F.filter("members", lambda m: m["new"] & (m["role"] == LEARNED_ROLE))
    start = lambda m: F.col("repeated") + m["length_before"] - F.col("first_at")
    targets = F.transform(
        learned,
        lambda m: F.struct(
            (start(m) + m["head"]).cast("int").alias("start"), (start(m) + m["length"] - len(TURN_END)).cast("int").alias("end")
        ),
    )
    return windows.select(
        "conv_id",
        "window",
        F.concat("prefix", F.array_join(F.transform("members", lambda m: m["marked"]), "")).alias("text"),
        "repeated",
        targets.alias("targets"),
        (F.col("tokens") + F.when(F.col("prefix") != "", F.col("system_tokens")).otherwise(0)).alias("tokens"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Each conversation as its windows hold it: ``conv_id, turns, learned, formatted_chars``.

    ``turns`` has the new turns of all windows, in order, and ``learned`` the texts under all loss masks.
    """
    parts = F.struct("window", new_turns(windows).alias("turns"), learned_texts(windows).alias("learned"))
    whole = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parts)).alias("parts"), F.sum(F.char_length("text")).alias("formatted_chars")
    )
    return whole.select(
        "conv_id",
        F.flatten("parts.turns").alias("turns"),
        F.flatten("parts.learned").alias("learned"),
        "formatted_chars",
    )
