"""Convert messages that quote each other, such as emails and forum posts, into conversations with quotes removed.

Quoted passages are linked to their source messages by sentence and line hashes, so partial, rewrapped and nested
quotes still match. Only DataFrame operations are used, and none requires an entire conversation to fit in a single
task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.numbering import with_row_number
from skytally.plans.joins import (
    broadcast_if_small,
    prepare_for_skew_join,
    join_null_safe,
)
from skytally.plans.lineage import LoopState, materialize

TURNS_PER_ROW = 256

_MESSAGE_KEY = ["conv_id", "turn"]
_FENCED_CODE = r"^```(?s:.*?)^```"
# Look ahead for the quote first to avoid searching for the attribution verb on every line.
_ATTRIBUTION = r"^(?=.*+\R++[ \t]*>).{0,200}\b(?:wrote|writes|said):[ \t]*\R++"
_QUOTED_LINE = r"^[ \t]*>.*\R?"
# Consecutive lines that begin with the same number of quote markers.
_PASSAGE = r"(?m)^(>*+).*(?:\R\1(?!>).*)*+"
# Whitespace after the end of a sentence, or a blank line.
_SENTENCE_END = r"\s(?:(?<=[.!?]\s)\s*|(?<=\n)\s*\n)"


def strip_quotes(text: Column | str) -> Column:
    """Remove quoted lines and their "... wrote:" attribution lines, preserving fenced code blocks."""
    unquoted = F.regexp_replace(
        text, f"(?m)({_FENCED_CODE})|{_ATTRIBUTION}|{_QUOTED_LINE}", "$1"
    )
    return F.btrim(unquoted, F.lit("\r\n"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Link quoted passages to their source messages.

    Returns one row per matched passage: `conv_id`, `turn`, `passage`, `level`, `source_turn` and `weight`.

    Each sentence or line is attributed to the first turn in its conversation that contains it unquoted, ignoring
    case, punctuation and whitespace. A passage's source is the earlier turn with the most attributed characters
    (`weight`); ties go to the latest turn. Messages with a null ID, turn or text are not linked.
    """
    messages = messages.select(*_MESSAGE_KEY, "text").dropna()
    source_units = _hash_text_units(_split_passages(messages).filter("level = 0"))
    source_units = source_units.groupBy("conv_id", "unit").agg(
        F.min("turn").alias("source_turn")
    )
    quoted_units = _hash_text_units(
        _split_passages(messages.filter(F.col("text").contains(">"))).filter(
            "level > 0"
        )
    )
    matched = (
        quoted_units.join(prepare_for_skew_join(source_units), ["conv_id", "unit"])
        .filter("source_turn < turn")
        .distinct()
    )
    weights = matched.groupBy(*_MESSAGE_KEY, "passage", "level", "source_turn").agg(
        F.sum("length").alias("weight")
    )
    best_sources = weights.groupBy(*_MESSAGE_KEY, "passage", "level").agg(
        F.max(F.struct("weight", "source_turn")).alias("best")
    )
    return best_sources.select(
        *_MESSAGE_KEY, "passage", "level", "best.source_turn", "best.weight"
    )


def order_replies(messages: DataFrame) -> DataFrame:
    """Assign each distinct message its position in thread order.

    Returns `conv_id`, `position`, `turn`, `role`, `content`, `reply_to`, `thread` and `quotes`.

    A message's parent is the source of its least nested quote, with ties broken by highest weight. A message with no
    parent is a thread root, and its turn identifies the thread. Positions are 1-based and follow a depth-first
    traversal of each thread, with siblings in turn order, so a conversation without quotes keeps its original order.

    `content` is the text with quotes removed; nulls are preserved. Identical rows are deduplicated. Distinct rows with
    the same turn share its links and are ordered consecutively by hash, and null turns sort last. Rows with a null
    `conv_id` form a single conversation without links. Other columns are ignored.
    """
    return _build_ordered_blocks(messages, TURNS_PER_ROW).select(
        "conv_id", F.inline("messages")
    )


def build_conversations(
    messages: DataFrame, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Collect the rows of `order_replies` into sorted arrays, returning `conv_id`, `part` and `messages`.

    Conversations with more than `turns_per_row` messages are split into multiple parts, numbered from 0.
    """
    blocks = _build_ordered_blocks(messages, turns_per_row)
    complete_blocks = blocks.filter("is_whole").select(
        "conv_id", F.lit(0).cast("long").alias("part"), "messages"
    )
    remaining_messages = blocks.filter("NOT is_whole").select(
        "conv_id", F.explode("messages").alias("message")
    )
    part = F.floor((F.col("message.position") - 1) / turns_per_row)
    regrouped = remaining_messages.groupBy("conv_id", part).agg(
        F.collect_list("message")
    )
    return complete_blocks.union(regrouped).withColumn(
        "messages", F.sort_array("messages")
    )


def _build_ordered_blocks(messages: DataFrame, block_size: int) -> DataFrame:
    """Group the rows of `order_replies` by conversation and turn range into arrays of up to roughly `block_size`.

    Texts are combined with their positions in a single shuffle. Blocks that contain an entire conversation
    (`is_whole`) need no further shuffle. Ranges skewed by duplicate turns are salted across multiple blocks.
    """
    version = F.xxhash64("role", F.isnull("role"), "text").alias("version")
    turn_range = F.expr(f"turn div {block_size}").alias("range")
    messages = messages.select(*_MESSAGE_KEY, version, turn_range, "role", "text")
    positions = _compute_message_positions(messages)
    key = F.struct("turn", "version")
    skewed_ranges = positions.groupBy("conv_id", "range").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_ranges = broadcast_if_small(
        materialize(skewed_ranges.filter("n_blocks > 1"))
    )

    payload = F.struct(
        key.alias("key"), "role", strip_quotes("text").alias("content")
    ).alias("said")
    metadata_entry = F.struct(
        key, F.struct("position", "reply_to", "thread", "quotes")
    ).alias("place")
    positions = positions.select(
        "conv_id", "range", "version", "n_messages", metadata_entry
    )
    combined = messages.select("conv_id", "range", "version", payload).unionByName(
        positions, allowMissingColumns=True
    )
    combined = join_null_safe(combined, skewed_ranges, ["conv_id", "range"], "left")
    blocks = combined.groupBy("conv_id", "range", F.pmod("version", "n_blocks")).agg(
        F.collect_set("said").alias("said"),
        F.map_from_entries(F.collect_list("place")).alias("places"),
        (F.max("n_messages") <= F.least(F.count("place"), F.lit(block_size))).alias(
            "is_whole"
        ),
    )

    def build_message(payload: Column, metadata: Column) -> Column:
        field_sources = {
            "position": metadata,
            "turn": payload["key"],
            "role": payload,
            "content": payload,
        }
        field_sources |= dict.fromkeys(["reply_to", "thread", "quotes"], metadata)
        return F.struct(
            *(source[name].alias(name) for name, source in field_sources.items())
        )

    aligned_metadata = F.transform(
        "said", lambda payload: F.col("places")[payload["key"]]
    )
    return blocks.select(
        "conv_id",
        "is_whole",
        F.zip_with("said", aligned_metadata, build_message).alias("messages"),
    )


def _compute_message_positions(messages: DataFrame) -> DataFrame:
    """Return each distinct message's links, `position` and conversation size (`n_messages`), without its text."""
    parent_turn = F.max(F.struct(-F.col("level"), "weight", "source_turn"))[
        "source_turn"
    ]
    quotes = F.sort_array(F.collect_set(F.struct("level", "source_turn")))
    replies = materialize(
        link_quotes(messages)
        .groupBy(_MESSAGE_KEY)
        .agg(parent_turn.alias("reply_to"), quotes.alias("quotes"))
    )

    threaded_replies = prepare_for_skew_join(
        replies.join(_compute_thread_positions(replies), _MESSAGE_KEY)
    )
    turns = (
        messages.drop("role", "text")
        .distinct()
        .join(threaded_replies, _MESSAGE_KEY, "left")
    )
    turns = turns.withColumn("thread", F.coalesce("thread", "turn"))
    sort_keys = [F.asc_nulls_last("thread"), F.asc_nulls_first("place"), "version"]
    turns = with_row_number(turns, ["conv_id"], sort_keys, "position")
    return join_null_safe(
        turns,
        turns.groupBy("conv_id").agg(F.count("*").alias("n_messages")),
        ["conv_id"],
    )


def _split_passages(messages: DataFrame) -> DataFrame:
    """Return one row per run of lines at the same quote level, with quote markers stripped from its `body`."""
    prose = F.regexp_replace("text", f"(?m){_FENCED_CODE}|{_ATTRIBUTION}", "")
    normalized = F.regexp_replace(prose, r"(?m)(?:^|\G)[ \t]*+>", ">")
    passages = F.posexplode(F.regexp_extract_all(normalized, F.lit(_PASSAGE), 0)).alias(
        "passage", "lines"
    )
    level = F.length(F.regexp_extract("lines", "^>*", 0))
    body = F.regexp_replace("lines", "(?m)^>+", "")
    return messages.select(*_MESSAGE_KEY, passages).select(
        *_MESSAGE_KEY, "passage", level.alias("level"), body.alias("body")
    )


def _hash_text_units(passages: DataFrame) -> DataFrame:
    """Compute the hash and length of each normalized sentence and line in the passages."""
    raw_units = F.explode(
        F.array_union(F.split("body", _SENTENCE_END), F.split("body", r"\R"))
    )
    normalized = F.trim(F.regexp_replace(F.lower("piece"), r"[^\p{L}\p{N}]+", " "))
    units = passages.withColumn("piece", raw_units).filter(
        F.col("piece").rlike(r"[\p{L}\p{N}]")
    )
    units = units.select(*_MESSAGE_KEY, "passage", "level", normalized.alias("words"))
    return units.withColumns(
        {"unit": F.xxhash64("words"), "length": F.length("words")}
    ).drop("words")


def _compute_thread_positions(replies: DataFrame) -> DataFrame:
    """Compute each reply's root turn (`thread`) and 1-based depth-first position in that thread (`place`).

    Uses pointer jumping on the Euler tour: each iteration doubles the reach of every back pointer and counts the
    replies skipped, until it reaches the root. A thread of n messages takes about log n iterations, regardless of
    its depth or width.
    """
    state = LoopState(replies.sparkSession)
    steps = _build_euler_tour(replies)
    steps = state.advance(steps.withColumn("place", F.col("step.enters").cast("long")))
    while True:
        next_steps = steps.join(
            steps.toDF("conv_id", "back", "further", "passed"),
            ["conv_id", "back"],
            "left",
        )
        updates = {
            "back": F.coalesce("further", "back"),
            "place": F.col("place") + F.zeroifnull("passed"),
        }
        next_steps = state.advance(next_steps.withColumns(updates).drop("further"))
        steps = next_steps.select(steps.columns)
        if next_steps.filter("passed IS NOT NULL").isEmpty():
            return steps.filter("step.enters").selectExpr(
                "conv_id", "step.turn", "back.turn AS thread", "place"
            )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build each thread's Euler tour: an entry and an exit `step` per reply, each with its predecessor in `back`."""

    def build_step(turn_col: str, is_entry: bool) -> Column:
        return F.struct(F.col(turn_col).alias("turn"), F.lit(is_entry).alias("enters"))

    def build_link(is_entry: bool, exit_col: str, fallback_entry_col: str) -> Column:
        predecessor = F.when(
            F.col(exit_col).isNotNull(), build_step(exit_col, False)
        ).otherwise(build_step(fallback_entry_col, True))
        return F.struct(
            build_step("turn", is_entry).alias("step"), predecessor.alias("back")
        )

    parent_key = ["conv_id", "reply_to"]
    siblings = with_row_number(
        replies.select(*parent_key, "turn"), parent_key, ["turn"], "nth"
    )
    previous_siblings = siblings.selectExpr(
        *parent_key, "nth + 1 AS nth", "turn AS elder"
    )
    last_replies = (
        replies.groupBy(parent_key).agg(F.max("turn")).toDF(*_MESSAGE_KEY, "last_reply")
    )
    nodes = siblings.join(previous_siblings, [*parent_key, "nth"], "left").join(
        last_replies, _MESSAGE_KEY, "left"
    )
    links = build_link(
        True, exit_col="elder", fallback_entry_col="reply_to"
    ), build_link(False, exit_col="last_reply", fallback_entry_col="turn")
    return nodes.select("conv_id", F.inline(F.array(*links)))
