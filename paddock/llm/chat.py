"""Format conversations as training texts of a limited length, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written as <|role|>text<|end|>. Only these marks hold "<|".
END = "<|end|>"

#: What a turn's marks count besides its text, in tokens.
MARK_TOKENS = 4

#: Turn numbers of one block. A conversation is laid out block by block, so a very
#: long one is the work of many tasks.
BLOCK_TURNS = 512

#: A block is handed as many of the turns before it, of which it repeats what it has room for.
HANDED_TURNS = 16

#: A piece of text that counts as a token: a word, a number or a sign.
PIECE = r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"


def escaped(text: Column) -> Column:
    """``text`` without any "<|": a backslash goes between, also where some are already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def estimated_tokens(text: Column) -> Column:
    """Words, numbers and signs of a text, or a quarter of its bytes if that is more."""
    return F.greatest(F.regexp_count(text, F.lit(PIECE)), F.ceil(F.octet_length(text) / 4)).cast("long")


def _window_starts(turns: Column, room: Column) -> Column:
    """Where windows start: as late as the sums of tokens allow.

    ``turns`` carry ``before``, the tokens of the block before them.
    """
    def step(starts: Column, turn: Column) -> Column:
        over = turn["before"] + turn["size"] - F.element_at(starts, -1)["before"] > room
        start = F.struct(turn["place"].alias("place"), turn["before"].alias("before"))
        return F.when((F.size(starts) == 0) | (turn["own"] & over), F.concat(starts, F.array(start))).otherwise(starts)

    nothing = F.array().cast("array<struct<place: int, before: bigint>>")
    return F.aggregate(F.filter(turns, lambda turn: turn["own"]), nothing, step)


def _with_sums(turns: Column) -> Column:
    """Give each turn its place in the block and the tokens before it."""
    sums = F.aggregate(turns, F.array(F.lit(0).cast("long")),
                       lambda sums, turn: F.concat(sums, F.array(F.element_at(sums, -1) + turn["size"])))
    numbered = F.transform(turns, lambda turn, place: turn.withField("place", place))
    return F.zip_with(numbered, F.slice(sums, 1, F.size(turns)), lambda turn, before: turn.withField("before", before))


def _loss_spans(turns: Column, first: Column) -> Column:
    """Start and length, in code points, of each new assistant text in the joined lines."""
    spans = F.array().cast("array<struct<start: bigint, length: bigint>>")
    state = F.struct(F.lit(0).cast("long").alias("at"), spans.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        span = F.struct((state["at"] + turn["head"]).alias("start"), turn["body"].alias("length"))
        learnt = turn["learn"] & (turn["place"] >= first)
        return F.struct((state["at"] + F.char_length(turn["line"])).alias("at"),
                        F.when(learnt, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, state, step, lambda state: state["spans"])


def format_conversations(conversations: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: Column | None = None) -> DataFrame:
    """Lay each conversation out in windows of at most ``budget`` tokens.

    A window is a span of whole turns, cut by running sums of their tokens. Before
    its new turns it repeats the conversation's opening system turn, if that has
    at most a quarter of the budget, and the last turns up to ``history`` tokens.
    The loss covers assistant texts only, and each in the one window where it is
    new. A turn that is too long for any window gets one of its own, uncut.
    ``tokens`` may give the tokens of a turn's text; by default they are estimated.

    Returns one row per window: conv_id, long (whether the conversation has several
    blocks), block and window (the order within the conversation), repeated (how many
    turns in front are repeats), text, and loss, an array of start and length in
    code points. :func:`read_turns` and :func:`read_learnt` read a window back.

    Reads conv_id, turn, role and text. Turns go by number, equal numbers by role
    and text, and NULL comes first; repeated rows are turns of their own. A NULL
    role or text is empty, and NULL ids form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<|"), _escaped_role(role), F.lit("|>"))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    rows = conversations.select(
        "conv_id", F.floor(F.greatest(number, F.lit(0)) / BLOCK_TURNS).alias("block"), number.alias("turn"),
        role.alias("role"), (role == "system").alias("system"), (role == "assistant").alias("learn"),
        F.concat(head, escaped(text), F.lit(END)).alias("line"), F.char_length(head).cast("long").alias("head"),
        F.char_length(escaped(text)).cast("long").alias("body"),
        (F.lit(MARK_TOKENS) + (estimated_tokens(text) if tokens is None else tokens)).cast("long").alias("size"))

    # Later blocks of long conversations: each is handed the opening system turn
    # and the turns just before it. The first is told that there are others.
    later = (conversations.where(F.col("turn") >= BLOCK_TURNS)
             .select("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("to_block")).distinct())
    opening = (rows.where("block = 0 AND system AND turn <= 0").join(
        later.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))
        .withColumn("block", F.col("to_block")).select(*rows.columns))
    handed = (rows.where(F.col("turn") % BLOCK_TURNS >= BLOCK_TURNS - HANDED_TURNS)
              .withColumn("block", F.col("block") + 1).withColumn("system", F.lit(False)))
    told = later.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("block"))
    every = (rows.withColumn("own", F.lit(True))
             .unionByName(opening.unionByName(handed).withColumn("own", F.lit(False)))
             .unionByName(told, allowMissingColumns=True))

    turn = F.struct("own", (~F.col("system")).alias("later"), "turn", "role", "line", "system", "learn", "head", "body", "size")
    blocks = (every.groupBy("conv_id", "block")
              .agg(F.collect_list(F.when(F.col("own").isNotNull(), turn)).alias("turns"),
                   F.max(F.col("own").isNull() | (F.col("block") > 0)).alias("long"))
              .where(F.exists("turns", lambda t: t["own"])))
    # Handed turns come first, the system turn before the others; then the block's own.
    in_order = F.array_sort("turns", lambda a, b: _compare(_rank(a), _rank(b)))
    blocks = blocks.withColumn("turns", _with_sums(in_order))
    first = F.element_at("turns", 1)
    kept = F.when(first["system"] & (first["size"] <= budget // 4), first["size"]).otherwise(0)
    blocks = blocks.withColumn("kept", kept)
    starts = _window_starts(F.col("turns"), F.lit(budget - history) - F.col("kept"))
    # There is always a start. The outer form keeps Spark from adding a filter that
    # says so, which would work the starts out a second time.
    windows = blocks.withColumn("starts", starts).select(
        "*", F.posexplode_outer("starts").alias("window", "start"))
    begin = F.col("start.place")
    end = F.coalesce(F.get("starts", F.col("window") + 1)["place"], F.size("turns"))

    def chosen(turn: Column) -> Column:
        near = F.col("start.before") - turn["before"] <= history
        return (turn["place"] < end) & ((turn["place"] >= begin) | near | ((turn["place"] == 0) & (F.col("kept") > 0)))

    windows = windows.withColumn("turns", F.filter("turns", chosen))
    return windows.select(
        "conv_id", "long", "block", "window",
        F.size(F.filter("turns", lambda turn: turn["place"] < begin)).alias("repeated"),
        F.array_join("turns.line", "").alias("text"),
        _loss_spans(F.col("turns"), begin).alias("loss"))


def _rank(turn: Column) -> Column:
    return F.struct(turn["own"], turn["own"] | turn["later"], turn["turn"], turn["role"], turn["line"])


def _compare(a: Column, b: Column) -> Column:
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)


def read_turns(text: Column, repeated: Column) -> Column:
    """The new turns of a window's text, as an array of role and text."""
    lines = F.split(text, r"<\|end\|>")
    new = F.slice(lines, repeated + 1, F.size(lines) - 1 - repeated)
    return F.transform(new, lambda line: F.struct(
        _unescaped_role(F.substring(F.substring_index(line, "|>", 1), F.lit(3), F.char_length(line))).alias("role"),
        unescaped(F.substring(line, F.instr(line, "|>") + 2, F.char_length(line))).alias("text")))


def read_learnt(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask."""
    return F.transform(loss, lambda span: unescaped(
        F.substring(text, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation, all read back from its windows.

    Returns conv_id, n_turns, turns_sha256 (each turn's role and text, a line end
    after either), loss_chars and loss_sha256 (the texts under the loss mask, with
    nothing between) and formatted_chars. A digest needs a conversation's whole text
    in one row. Most have a single block and are not moved again for it.
    """
    turns = read_turns(F.col("text"), F.col("repeated"))
    read = windows.select(
        "conv_id", "long", "block", "window", F.size(turns).cast("long").alias("n"),
        F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(read_learnt(F.col("text"), F.col("loss")), "").alias("learnt"),
        F.char_length("text").cast("long").alias("chars"))

    def joined(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
        listed = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(order, "said", "learnt"))).alias("parts"),
                                          F.sum("n").alias("n"), F.sum("chars").alias("chars"))
        return listed.select(*keys, "n", "chars", F.array_join("parts.said", "").alias("said"),
                             F.array_join("parts.learnt", "").alias("learnt"))

    blocks = joined(read, ["conv_id", "block", "long"], "window")
    columns = ["conv_id", "n", "chars", "said", "learnt"]
    whole = blocks.where(~F.col("long")).select(*columns).unionByName(
        joined(blocks.where("long"), ["conv_id"], "block").select(*columns))
    return whole.select(
        "conv_id", F.col("n").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"))
