"""Format conversations as training windows with a loss mask.

A conversation may be longer than a model's context. The running sum of its turns'
tokens tells which turns fit a window, counted from the window's first turn. Every
window opens with the system turn and repeats the last turns before it up to a limit,
and always the question of its first answer. Only assistant texts that are new in a
window lie under its loss mask: over all windows each one is trained on once.

Template: ``<|role|>ROLE<|text|>TEXT<|end|>`` for each turn. Control strings inside
a role or text, of this template and of common others, get a backslash after their
first character; ``unescaped`` takes it out again.

Everything here is DataFrame functions. A conversation with very many turns is
summed in blocks, so no task sorts it as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.links import stored

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
# Openings of <|...|>, <s>, </s>, [INST] and [/INST], with the backslashes they hold so far.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"
BLOCK_TURNS = 256
STRETCH_WINDOWS = 16


def escaped(text: str | Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: str | Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def turn_tokens(text: str | Column) -> Column:
    """An estimate of a turn's tokens: one for four bytes, and four for the markers."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns with their place in the conversation's running sum of tokens.

    ``start`` and ``end`` bound a turn, ``system`` is the size of the opening system
    turn, and ``question`` the last turn before this one that is neither an answer nor
    that. All are worked out within blocks of turns and carried from block to block.
    """
    within = Window.partitionBy("conv", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "said", "tokens")
    rows = turns.withColumn("end", F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("start", F.col("end") - F.col("tokens"))
    asks = F.when(~F.col("role").isin("assistant", "system"), F.struct("start", "tokens"))
    rows = rows.withColumn("asks", asks).withColumn("asked", F.max("asks").over(within.rowsBetween(Window.unboundedPreceding, -1)))

    leads = (F.col("start") == 0) & (F.col("role") == "system")
    blocks = rows.groupBy("conv", "block").agg(
        F.sum("tokens").alias("sum"), F.max("asks").alias("asks"), F.max(F.when(leads, F.col("tokens"))).alias("led")
    )
    upto = Window.partitionBy("conv").orderBy(F.col("block").asc_nulls_first())
    before = F.coalesce(F.sum("sum").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("before", before).withColumn("system", F.coalesce(F.first("led").over(upto), F.lit(0)))
    last = F.when(F.col("asks").isNotNull(), _moved("asks"))
    carried = F.last(last, ignorenulls=True).over(upto.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(F.col("conv").alias("c"), F.col("block").alias("b"), "before", "system", carried.alias("carried"))

    rows = rows.join(blocks, F.col("conv").eqNullSafe(F.col("c")) & F.col("block").eqNullSafe(F.col("b")))
    question = F.when(F.col("asked").isNotNull(), _moved("asked")).otherwise(F.col("carried"))
    return rows.select(
        "conv",
        "role",
        "said",
        "tokens",
        (F.col("before") + F.col("start")).alias("start"),
        (F.col("before") + F.col("end")).alias("end"),
        "system",
        question.alias("question"),
    )


def _moved(turn: str) -> Column:
    """A turn's place in its block as its place in the conversation."""
    return F.struct((F.col("before") + F.col(turn)["start"]).alias("start"), F.col(turn)["tokens"].alias("tokens"))


def _with_windows(rows: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """Numbered turns with the ``window`` each is new in, named by the start of its first turn.

    Every turn knows what a window that opens with it would repeat: ``history`` tokens
    before it, and the question at ``asked`` if it is an answer whose question lies
    further back. From that follows how far such a window reaches. A pass over the turns
    then opens a window wherever the last one is full. A conversation is passed over in
    stretches of ``STRETCH_WINDOWS`` windows, each of which opens one of its own.
    """
    first = F.col("start") == 0
    room = F.lit(window_tokens) - F.col("system") - F.col("tokens")
    near = F.greatest(F.lit(0), F.least(F.lit(history_tokens), room))
    far = (F.col("role") == "assistant") & (F.col("question")["start"] < F.col("start") - near)
    far = F.coalesce(far, F.lit(False))
    extra = F.when(far, F.col("question")["tokens"]).otherwise(0)
    history = F.when(first, 0).otherwise(F.greatest(F.lit(0), F.least(F.lit(history_tokens), room - extra)))
    rows = rows.select(
        "*",
        F.when(far, F.col("question")["start"]).alias("asked"),
        history.alias("history"),
        F.when(first, window_tokens).otherwise(F.col("start") + window_tokens - F.col("system") - extra - history).alias("reach"),
        F.floor(F.col("start") / (STRETCH_WINDOWS * window_tokens)).alias("stretch"),
    )
    turn = F.struct("start", "end", "reach", "role", "said", "history", "asked")
    stretches = rows.groupBy("conv", "stretch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    nothing = F.struct(F.array().cast("array<bigint>").alias("opened"), F.lit(-1).cast("long").alias("reach"))
    opened = F.aggregate(
        "turns",
        nothing,
        lambda done, t: F.when(
            t["end"] > done["reach"],
            F.struct(F.concat(done["opened"], F.array(t["start"])).alias("opened"), t["reach"].cast("long").alias("reach")),
        ).otherwise(done),
        lambda done: done["opened"],
    )
    placed = stretches.select("conv", "turns", opened.alias("opened")).select("conv", "opened", F.inline("turns"))
    window = F.array_max(F.filter("opened", lambda o: o <= F.col("start")))
    return placed.select("conv", window.alias("window"), "start", "role", "said", "history", "asked")


def _repeated(rows: DataFrame, history_tokens: int) -> DataFrame:
    """The turns that windows repeat: the system turn, then history and questions."""
    leads = (F.col("start") == 0) & (F.col("role") == "system")
    later = rows.where((F.col("start") == F.col("window")) & (F.col("window") > 0))
    later = later.select(F.col("conv").alias("c"), F.col("window").alias("w"), "history", "asked")
    same = F.col("conv").eqNullSafe(F.col("c"))
    turns = rows.select("conv", "start", "role", "said")
    system = turns.where(leads).join(later.select("c", "w"), same).withColumn("part", F.lit(0))

    # Turns and wanted ranges meet in cells of the running sum, so a long conversation is dealt out.
    cell = max(history_tokens, 1)
    recent = F.when(F.col("history") > 0, F.struct((F.col("w") - F.col("history")).alias("low"), (F.col("w") - 1).alias("high")))
    question = F.when(F.col("asked").isNotNull(), F.struct(F.col("asked").alias("low"), F.col("asked").alias("high")))
    wanted = later.select("c", "w", F.explode(F.array_compact(F.array(recent, question))).alias("r")).select("c", "w", "r.*")
    wanted = wanted.withColumn("low", F.greatest(F.col("low"), F.lit(0)))
    wanted = wanted.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor(F.col("high") / cell))))
    inside = F.col("start").between(F.col("low"), F.col("high")) & (F.floor(F.col("start") / cell) == F.col("cell"))
    history = turns.where(~leads).join(wanted, same & inside).withColumn("part", F.lit(1))
    columns = ["conv", F.col("w").alias("window"), "start", "role", "said", "part"]
    return system.select(*columns).unionByName(history.select(*columns))


def chat_windows(
    turns: DataFrame,
    window_tokens: int = 1024,
    history_tokens: int = 256,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: str | Column | None = None,
) -> DataFrame:
    """``(conv_id, window, text, new_from, loss)``, one row for each window.

    ``window`` is the number of tokens before its first new turn, ``new_from`` where the
    turns that no earlier window has begin, and ``loss`` the masked spans (start,
    length), both in characters from 0. ``tokens`` gives the size of a turn with its
    markers, of which at least one is counted; without it, or where it is null, the
    size is estimated.

    A window holds at most ``window_tokens``, repeated turns included. Only one with a
    single new turn can hold more, as turns are never cut and an answer always comes with
    its question. Rows are ordered by turn, with null first; ties by role and text. Null
    texts and roles are empty, repeated rows are turns of their own, and a null
    conv_id is a conversation as well.
    """
    said = F.coalesce(text, F.lit(""))
    size = turn_tokens(said) if tokens is None else F.coalesce(tokens, turn_tokens(said))
    rows = turns.select(
        F.col(conv_id).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        said.alias("said"),
        F.greatest(size.cast("long"), F.lit(1)).alias("tokens"),
        F.floor(F.col(turn) / BLOCK_TURNS).alias("block"),
    )
    rows = stored(turns.sparkSession, _with_windows(_numbered(rows), window_tokens, history_tokens), "chat-turns")

    marked = F.concat(F.lit(ROLE), escaped("role"), F.lit(TEXT), escaped("said"), F.lit(END))
    new = rows.select("conv", "window", "start", "role", "said", F.lit(2).alias("part"))
    placed = new.unionByName(_repeated(rows, history_tokens)).withColumn("marked", marked)
    upto = Window.partitionBy("conv", "window").orderBy("part", "start").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("to", F.sum(F.length("marked")).over(upto))
    size = F.length(escaped("said"))
    mask = F.struct((F.col("to") - len(END) - size).alias("start"), size.alias("length"))
    trained = (F.col("part") == 2) & (F.col("role") == "assistant")
    return placed.groupBy("conv", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("to", "marked"))), lambda x: x["marked"]), "").alias("text"),
        F.min(F.when(F.col("part") == 2, F.col("to") - F.length("marked"))).alias("new_from"),
        F.array_sort(F.collect_list(F.when(trained, mask))).alias("loss"),
    ).withColumnRenamed("conv", "conv_id")


def new_turns(text: Column, new_from: Column) -> Column:
    """Read a window back: an array of (role, text) of the turns that no earlier window has."""
    new = F.substr(text, (new_from + 1).cast("int"))
    marked = F.filter(F.split(new, r"<\|end\|>"), lambda t: t != "")
    return F.transform(
        marked,
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, r"(?s)^<\|role\|>(.*?)<\|text\|>", 1)).alias("role"),
            unescaped(F.regexp_extract(t, r"(?s)<\|text\|>(.*)$", 1)).alias("text"),
        ),
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when they are read back, as counts and SHA-256 digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a line end;
    ``loss_sha256`` covers everything under the loss mask. Both join a whole
    conversation in one value.
    """
    turns = new_turns(F.col("text"), F.col("new_from"))
    masked = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    parts = windows.select(
        "conv_id",
        "window",
        F.length("text").alias("chars"),
        F.array_join(masked, "").alias("masked"),
        turns.alias("turns"),
    ).select(
        "conv_id",
        "chars",
        F.size("turns").alias("n"),
        F.struct(
            "window",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            "masked",
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.sum("chars").cast("long").alias("formatted_chars"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    said = F.array_join(F.transform("parts", lambda p: p["said"]), "")
    masked = F.array_join(F.transform("parts", lambda p: p["masked"]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(masked).cast("long").alias("loss_chars"),
        F.sha2(masked, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report on each one what its windows hold."""
    return window_digests(chat_windows(conversations))
