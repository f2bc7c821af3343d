"""Turn messages that quote each other, as in mail and forums, into chats without the quotes.

Quoted sentences are hashed and joined to the message that wrote them, which tells what each
message replies to. Threads are then put in reply order. Only built-in operations are used, and no
step needs a whole conversation, thread or set of copies in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    bitwise_not,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    flatten,
    floor,
    get,
    inline,
    last,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwatch.llm.columns import let, text_or_empty
from tillwatch.llm.tables import prepare_ids_for_join, stored
from tillwatch.operators.as_of import as_of_join

_QUOTE_MARKS = r"^(?:[ \t]*+>)++"
# How mail programs introduce a quote in English, German, French and Spanish.
_ATTRIBUTION = r"(?iu)\b(?:wrote|writes|schrieb\b.{0,120}|a écrit|escribió) ?:\s*$"
# The end of a sentence or a blank line. One class comes first, as that is all most characters meet.
_SENTENCE_BREAK = r"[.!?\n](?:(?<!\n)\s|(?<=\n)[\s>]*\n)"
_LAST_LINE_OF_PASSAGE = r"[.!?]\s*+$|^[\s>]*+$"
_MESSAGES_PER_WINDOW = 4096
_AFTER_ALL_TURNS = 2**63 - 1


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per distinct message (conv_id, turn, role, text), placed in its thread.

    A quoted sentence belongs to the latest earlier message of the conversation that wrote it,
    whatever its case, punctuation and line breaks. The parent is the message that most text of
    the shallowest matched quote level belongs to, the later one on a tie. A message that quotes
    nothing known starts a thread, whose ``thread_id`` is its ``message_id``. ``position`` counts
    from 0: a message, then each reply to it in turn order, followed by its own replies.

    ``text`` loses the quoted lines whose sentences were all found, and their attribution lines. Any
    other line stays, such as a quote from outside or a ``>>>`` prompt. A null text becomes empty,
    and one of any length is read whole. Turns only give the order: they may have gaps, equal ones
    go by ``message_id``, and null comes last. Null conversation ids form one conversation.
    Conversations and sentences are told apart by 64-bit hashes. Other columns are ignored, and an
    empty table stays empty.
    """
    parsed = stored(_parse_messages(messages))
    # Repeats are found on the keys alone, so that texts and sentences stay where they are.
    firsts = stored(
        parsed.groupBy("id", "scope", "order").agg(
            F.min("row").alias("row"), count("*").alias("copies")
        )
    )
    sizes = firsts.groupBy("scope").count()
    long_scopes = prepare_ids_for_join(
        sizes.filter(col("count") > _MESSAGES_PER_WINDOW).select("scope")
    )
    if long_scopes.isEmpty():
        long_scopes = None
    parents = _find_parents(_deduplicate_messages(parsed, firsts), long_scopes)
    sourced = stored(firsts.drop("copies").join(parents, ["id", "scope"], "left"))
    links = sourced.drop("unlinked")
    ordered = links.join(_compute_reply_order(links, long_scopes), ["id", "scope"])
    places = prepare_ids_for_join(ordered.drop("scope", "order"))
    placed = parsed.select("row", "conv_id", "turn", "role", "text").join(places, "row")
    strays = sourced.filter(size("unlinked") > 0).select(
        "id", "scope", "row", "unlinked"
    )
    if not strays.isEmpty():
        restored = placed.join(
            _restore_unlinked_quotes(messages, strays), "row", "left"
        )
        placed = restored.withColumn("text", coalesce("restored", "text"))
    return placed.select(
        "conv_id",
        "turn",
        col("id").alias("message_id"),
        col("parent").alias("parent_id"),
        col("root").alias("thread_id"),
        "depth",
        "position",
        "role",
        "text",
    )


def format_chats(linked: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """The threads of ``link_replies`` as ``chat`` texts, with their ``turns`` in reply order.

    Each message reads ``<|role|>``, its text and ``<|end|>``; a null role is ``unknown``. A long
    thread continues in further rows, numbered by ``part``, so that no row grows without bound.
    """
    role = coalesce("role", lit("unknown"))
    rendered = concat(lit("<|"), role, lit("|>\n"), "text", lit("<|end|>")).alias(
        "chat"
    )
    part = floor(col("position") / messages_per_part).alias("part")
    in_order = sort_array(collect_list(struct("position", "turn", rendered)))
    parts = linked.groupBy("conv_id", "thread_id", part).agg(in_order.alias("messages"))
    return parts.select(
        "conv_id",
        "thread_id",
        "part",
        size("messages").cast("long").alias("n_messages"),
        col("messages.turn").alias("turns"),
        array_join("messages.chat", "\n").alias("chat"),
    )


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """``scope`` stands for the conversation, in which messages sort by ``order`` and ``id``."""
    text = text_or_empty("text")
    return messages.select(
        "conv_id",
        "turn",
        "role",
        xxhash64("conv_id").alias("scope"),
        coalesce(col("turn").cast("long"), lit(_AFTER_ALL_TURNS)).alias("order"),
        xxhash64(to_json(struct("conv_id", "turn", "role")), text).alias("id"),
        text.alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each numbered ``row`` with the sentences of every level, and its ``text`` without quotes."""
    own_text = _join_lines(
        F.filter("lines", lambda line: (line["level"] == 0) & ~line["introduces"])
    )
    has_quotes = exists("sentences", lambda sentence: sentence["level"] > 0)
    levels = array_distinct("lines.level")
    per_level = transform(levels, lambda level: _hash_sentences(col("lines"), level))
    return (
        _add_message_keys(messages)
        .withColumns(
            {"row": monotonically_increasing_id(), "lines": _parse_lines(col("text"))}
        )
        .withColumn("sentences", flatten(per_level))
        .withColumn(
            "text", when(has_quotes, own_text).otherwise(_join_lines(col("lines")))
        )
        .drop("lines")
    )


def _restore_unlinked_quotes(messages: DataFrame, strays: DataFrame) -> DataFrame:
    """The ``restored`` text of each ``row`` that quotes sentences which nobody wrote before.

    Lines are kept or removed in *passages*: runs of one level that end with a sentence. One without
    any sentence, such as an attribution, goes only if the nearest quote does.
    """

    def passages(lines: Column) -> Column:
        def is_last(number: Column) -> Column:
            line = lines[number - 1]
            following = get(lines, number)
            goes_on = (
                line["level"].eqNullSafe(following["level"]) & ~following["introduces"]
            )
            return (
                ~goes_on
                | line["introduces"]
                | line["body"].rlike(_LAST_LINE_OF_PASSAGE)
            )

        def cut(ends: Column, end: Column, number: Column) -> Column:
            start = coalesce(get(ends, number - 1), lit(0))
            return F.slice(lines, start + 1, end - start)

        ends = F.filter(sequence(lit(1), size(lines)), is_last)
        return let(
            ends, lambda known: transform(known, lambda end, n: cut(known, end, n))
        )

    def judged(lines: Column) -> Column:
        level = lines[0]["level"]
        goes = let(
            _hash_sentences(lines, level)["sentence"],
            lambda found: when(size(found) > 0, ~arrays_overlap(found, "unlinked")),
        )
        is_own = (level == 0) & ~lines[0]["introduces"]
        return struct(lines.alias("lines"), is_own.alias("is_own"), goes.alias("goes"))

    def kept(all_judged: Column) -> Column:
        def stays(passage: Column, number: Column) -> Column:
            near = (get(all_judged, number + step) for step in (0, 1, 2, 3, -1))
            verdicts = (when(~each["is_own"], each["goes"]) for each in near)
            return passage["is_own"] | ~coalesce(*verdicts, lit(False))

        return _join_lines(flatten(F.filter(all_judged, stays)["lines"]))

    restored = let(transform(let(_parse_lines(col("text")), passages), judged), kept)
    raw = (
        _add_message_keys(messages)
        .join(strays, ["id", "scope"])
        .dropDuplicates(["row"])
    )
    return stored(raw.select("row", restored.alias("restored")))


def _join_lines(lines: Column) -> Column:
    return btrim(array_join(lines["body"], "\n"), lit(" \t\n"))


def _parse_lines(text: Column) -> Column:
    """The ``level`` and ``body`` of each line, and whether it only ``introduces`` a quote."""

    def parse(line: Column) -> Column:
        marks = translate(regexp_extract(line, _QUOTE_MARKS, 0), " \t", "")
        return struct(length(marks).alias("level"), line.alias("body"))

    def with_attributions(lines: Column) -> Column:
        def marked(line: Column, number: Column) -> Column:
            following = get(lines, number + 1)
            is_blank = ltrim(following["body"], lit(" \t>")) == ""
            quoted = when(is_blank, get(lines, number + 2)).otherwise(following)
            goes_deeper = coalesce(quoted["level"] > line["level"], lit(False))
            introduces = (
                line["body"].contains(":")
                & goes_deeper
                & line["body"].rlike(_ATTRIBUTION)
            )
            return line.withField("introduces", introduces)

        return transform(lines, marked)

    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return let(transform(lines, parse), with_attributions)


def _hash_sentences(lines: Column, level: Column) -> Column:
    """The hash and length of each normalised sentence at one quote level."""

    def normalise(sentence: Column) -> Column:
        # Spaces and plain letters are most of a text, and are settled before the costly classes.
        return regexp_replace(replace(sentence, lit(" ")), r"[^a-z\p{L}\p{N}]", "")

    def describe(sentence: Column) -> Column:
        return struct(
            level.alias("level"),
            xxhash64(sentence).alias("sentence"),
            length(sentence).alias("chars"),
        )

    def said(line: Column) -> Column:
        return when(
            (line["level"] == level) & ~line["introduces"], line["body"]
        ).otherwise("")

    raw = split(lower(array_join(transform(lines, said), "\n")), _SENTENCE_BREAK)
    return transform(
        array_distinct(array_remove(transform(raw, normalise), "")), describe
    )


def _deduplicate_messages(parsed: DataFrame, firsts: DataFrame) -> DataFrame:
    repeated = firsts.filter(col("copies") > 1).select(
        "id", "scope", col("row").alias("first")
    )
    marked = parsed.join(prepare_ids_for_join(repeated), ["id", "scope"], "left")
    return marked.filter(col("row") == coalesce("first", "row"))


def _find_parents(parsed: DataFrame, long_scopes: DataFrame | None) -> DataFrame:
    """Per message with quotes: its ``parent``, if any, and the sentences that are ``unlinked``."""
    sentences = parsed.select("scope", "order", "id", inline("sentences"))
    sourced = _with_previous_message(
        sentences, "sentence", col("level") == 0, long_scopes
    )
    is_found = col("previous_id").isNotNull()
    votes = (
        sourced.filter(col("level") > 0)
        .withColumn("unlinked", when(~is_found, col("sentence")))
        .groupBy("id", "scope", "level", "previous_order", "previous_id", "unlinked")
        .agg(F.sum("chars").alias("chars"))
    )
    vote = when(
        is_found, struct(-col("level"), "chars", "previous_order", "previous_id")
    )
    return votes.groupBy("id", "scope").agg(
        F.max(vote)["previous_id"].alias("parent"),
        collect_list("unlinked").alias("unlinked"),
    )


def _with_previous_message(
    rows: DataFrame, group: str, counts: Column, long_scopes: DataFrame | None
) -> DataFrame:
    """Add ``previous_order`` and ``previous_id``: the group's last earlier message that ``counts``.

    A window does this for all but the ``long_scopes``, whose groups an as-of join spreads out.
    """
    earlier = Window.partitionBy(group, "scope").orderBy("order", "id", counts)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    previous = {
        f"previous_{name}": last(when(counts, col(name)), ignorenulls=True).over(
            earlier
        )
        for name in ("order", "id")
    }
    if long_scopes is None:
        return rows.withColumns(previous)

    def moment(is_written: bool) -> Column:
        return struct("order", "id", lit(is_written).alias("is_written"))

    short, long = (
        rows.join(long_scopes, "scope", how) for how in ("left_anti", "left_semi")
    )
    authors = (col(name).alias(f"previous_{name}") for name in ("order", "id"))
    written = long.filter(counts).select(
        group, "scope", moment(True).alias("since"), *authors
    )
    asking = long.withColumn("at", moment(False))
    traced = as_of_join(asking, written, "at", "since", [group, "scope"])
    return short.withColumns(previous).unionByName(traced.drop("at", "since"))


def _compute_reply_order(links: DataFrame, long_scopes: DataFrame | None) -> DataFrame:
    """``root``, ``depth`` and ``position`` of each message, by ranking an Euler tour of its thread.

    Each step knows the one before it, and every pass doubles the stretch that a step has summed up
    (Tarjan and Vishkin 1985). A step that has reached its root is not written again.
    """
    tour = stored(_build_euler_tour(links, long_scopes))
    is_ranked = col("before").isNull()
    ranked = tour.filter(is_ranked)
    waiting = tour.filter(~is_ranked)
    while not waiting.filter("enters").isEmpty():
        tour = ranked.union(waiting)
        earlier = tour.selectExpr("scope", "step AS before", "struct(*) AS earlier")
        doubled = stored(
            waiting.join(earlier, ["before", "scope"]).selectExpr(
                "scope",
                "step",
                "enters",
                "earlier.before",
                "earlier.root",
                "entered + earlier.entered AS entered",
                "open + earlier.open AS open",
            )
        )
        ranked = ranked.union(doubled.filter(is_ranked))
        waiting = doubled.filter(~is_ranked)
    return ranked.filter("enters").selectExpr(
        "scope", "step AS id", "root", "open - 1 AS depth", "entered - 1 AS position"
    )


def _build_euler_tour(links: DataFrame, long_scopes: DataFrame | None) -> DataFrame:
    """The steps that enter a message, visit its replies and leave it, each with the one ``before``.

    Entering is named by the message's id and leaving by that id's complement. Where no message has
    two replies, nothing is entered after a leaving, so those conversations need no such steps.
    """

    def steps(rows: DataFrame, enters: bool, before: Column) -> DataFrame:
        return rows.select(
            "scope",
            (col("id") if enters else bitwise_not("id")).alias("step"),
            lit(enters).alias("enters"),
            before.alias("before"),
            col("id").alias("root"),
            lit(1 if enters else 0).cast("long").alias("entered"),
            lit(1 if enters else -1).cast("long").alias("open"),
        )

    replies = links.filter(col("parent").isNotNull())
    siblings = stored(_with_previous_message(replies, "parent", lit(True), long_scopes))
    forked = siblings.filter(col("previous_id").isNotNull()).select("scope").distinct()
    in_forks = links.join(prepare_ids_for_join(forked), "scope", "left_semi")
    last_replies = in_forks.groupBy(col("parent").alias("id"), "scope").agg(
        F.max(struct("order", "id"))["id"].alias("last")
    )
    with_last = in_forks.join(last_replies, ["id", "scope"], "left")
    return (
        steps(links.filter(col("parent").isNull()), True, col("parent"))
        .union(steps(siblings, True, coalesce(bitwise_not("previous_id"), "parent")))
        .union(steps(with_last, False, coalesce(bitwise_not("last"), "id")))
    )
