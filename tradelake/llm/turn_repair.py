"""Repairs of conversations whose turns are damaged, with the fewest changes.

A sound conversation may open with a system turn; after that, user and assistant take turns, and the assistant has the last word.  Turns can be kept,
given another role, deleted or inserted, each at a price, and the cheapest sequence of edits is found by the Viterbi algorithm.

Long conversations are cut into chunks that run side by side.  What the rest of a conversation costs depends on what came before only by a vector of four costs, one
for each state.  Every chunk but the last first starts from a guessed vector.  Then passes repeat the chunks whose guess was wrong, and a repeated chunk stops as soon as
its new vector differs from its old one by a constant alone, since from there on nothing else changes.  With the true vectors known, the edits are read off from the front.

A pass puts right at least one more chunk of each conversation, and after two passes mostly all; a long stretch of turns that have no role takes a pass for each chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.ordering import joined_sha256, numbered_turns
from tradelake.llm.text import staged

CHUNK_TURNS = 4096

# Prices of the edits.  A kept or changed turn that breaks off costs one more.
CHANGE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, after a system turn, after a user's, after an assistant's.  From each, the next user or assistant turn leads to one other.
_SYSTEM, _USER, _ASSISTANT = 1, 2, 3
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
# What is still to pay after the last turn: a user's needs an answer, a system turn a question too.
_AT_END = (0, 2 * INSERT, INSERT, 0)

# A turn as one character: who speaks (0 anyone else, or a state) plus four times its fault.
_FAULTS = {"truncated": 1, "blank": 2, "duplicate": 3}
_CODES = "0123456789:;<=>?"
_SPACE = " \t\n\x0b\x0c\r"


def _before(code: int, after: tuple) -> tuple:
    """The costs from before a turn on, given those after it."""
    speaker, fault = code % 4, code // 4
    if fault > 1:
        return tuple(DELETE + c for c in after)
    costs = []
    for state, onwards in enumerate(_NEXT):
        cost = min(DELETE + after[state], CHANGE + fault + after[onwards])
        if speaker == onwards or (speaker == _SYSTEM and state == 0):
            cost = min(cost, fault + after[speaker])
        costs.append(cost)
    user, assistant = costs[_USER], costs[_ASSISTANT]
    costs[_USER], costs[_ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(costs[0], INSERT + costs[_USER]), min(costs[1], INSERT + costs[_USER]), costs[_USER], costs[_ASSISTANT]


def _level(costs) -> tuple:
    """Costs less their smallest, so that vectors which differ by a constant are equal."""
    least = min(costs)
    return tuple(c - least for c in costs)


def start_costs(codes: str, after: tuple) -> tuple:
    """The levelled costs at the start of a chunk."""
    for c in reversed(codes):
        after = _level(_before(_CODES.index(c), after))
    return after


def corrected_start(codes: str, after: tuple, guess: tuple, guessed_start: tuple) -> tuple:
    """As :func:`start_costs`, but only as far back as a run from the vector ``guess`` still differs."""
    for c in reversed(codes):
        code = _CODES.index(c)
        after, guess = _level(_before(code, after)), _level(_before(code, guess))
        if after == guess:
            return guessed_start
    return after


def trace(codes: str, after: tuple, state: int, last: bool) -> tuple[str, str, list, int, int]:
    """The cheapest edits of a chunk from ``state`` on, the least in ASCII order among equals.

    Returns their initials, the resulting speakers, the turns they stand at (None for an insertion), their price, and the state at the end.
    """
    costs = [after]
    for c in reversed(codes):
        costs.append(_before(_CODES.index(c), costs[-1]))
    costs.reverse()
    edits, speakers, places, price, at = [], [], [], 0, 0
    while at < len(codes) or (last and costs[at][state]):
        left, onwards = costs[at][state], _NEXT[state]
        # Delete, Insert, Keep, Rerole: the first that keeps the total is the least.
        if at < len(codes):
            speaker, fault = _CODES.index(codes[at]) % 4, _CODES.index(codes[at]) // 4
            keeps = fault < 2 and (speaker == onwards or (speaker == _SYSTEM and state == 0))
        if at < len(codes) and left == DELETE + costs[at + 1][state]:
            edit, paid, to = "D", DELETE, state
        elif left == INSERT + costs[at][onwards]:
            edit, paid, to = "I", INSERT, onwards
        elif keeps and left == fault + costs[at + 1][speaker]:
            edit, paid, to = "K", fault, speaker
        else:
            edit, paid, to = "R", CHANGE + fault, onwards
        edits.append(edit)
        speakers.append("-" if edit == "D" else "-sua"[to])
        places.append(None if edit == "I" else at)
        at += edit != "I"
        price, state = price + paid, to
    return "".join(edits), "".join(speakers), places, price, state


# ------------------------------------------------------------------- turns


def faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``turn``, ``speaker`` (a state, or 0) and the first ``fault`` of each numbered turn: blank, duplicate, truncated or null."""
    end = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    # Two hashes of 64 bits from different seeds tell texts apart.
    same = [F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b")]
    speaker = F.element_at(F.create_map(*map(F.lit, ("s", _SYSTEM, "u", _USER, "a", _ASSISTANT))), F.left("role", F.lit(1)))
    light = turns.select("conv_id", "position", "turn", F.coalesce(speaker, F.lit(0)).alias("speaker"), fault.alias("fault"), *same)
    light = staged(light, "turn-faults")
    firsts = light.groupBy("conv_id", "a", "b").agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("first"))
    again = F.col("first").isNull() & (F.coalesce("fault", F.lit("")) != "blank")
    joined = light.join(firsts, ["conv_id", "position"], "left")
    return joined.select("conv_id", "position", "turn", "speaker", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault"))


def _chunks(found: DataFrame, chunk_turns: int) -> DataFrame:
    """The turns of each chunk as one text of codes, with the code before it and whether it is the conversation's last."""
    number = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for f in _FAULTS.items() for x in f]), F.col("fault")), F.lit(0))
    code = F.substring(F.lit(_CODES), F.col("speaker") + 4 * number + 1, F.lit(1))
    chunk = F.floor(F.col("position") / chunk_turns).alias("chunk")
    held = found.groupBy("conv_id", chunk).agg(F.sort_array(F.collect_list(F.struct("position", code.alias("code")))).alias("turns"))
    codes = held.select("conv_id", "chunk", F.array_join("turns.code", "").alias("codes"))
    order = Window.partitionBy("conv_id").orderBy("chunk")
    return codes.withColumns({"earlier": F.coalesce(F.lag(F.right("codes", F.lit(1))).over(order), F.lit("")), "last": F.lead("chunk").over(order).isNull()})


def _mapped(chunks: DataFrame, new: dict[str, str], row) -> DataFrame:
    """``chunks`` with the columns ``new`` (name to type) that ``row`` gives for each row."""
    schema = chunks.select("*", *[F.lit(None).cast(t).alias(c) for c, t in new.items()]).schema
    names, types = chunks.columns, [pa.field(c, _ARROW[t]) for c, t in new.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(zip(*(row(**r) for r in batch.to_pylist()))) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(v, f.type) for v, f in zip(results, types))], names=[*names, *(f.name for f in types)])

    return chunks.mapInArrow(run, schema)


_ARROW = {"array<int>": pa.list_(pa.int32()), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the true costs ``after`` each of them."""
    guess = F.array(*[F.when(F.col("last"), c).otherwise(0) for c in _AT_END])
    costs = _mapped(chunks.withColumn("after", guess), {"start": "array<int>"}, lambda codes, after, **_: (start_costs(codes, tuple(after)),))
    costs = staged(costs, "chunk-costs")
    while True:
        following = costs.filter("chunk > 0").select("conv_id", (F.col("chunk") - 1).alias("chunk"), F.col("start").alias("wanted"))
        known = costs.join(following, ["conv_id", "chunk"], "left")
        wrong = staged(known.filter("wanted <> after"), "wrong-guesses")
        if wrong.isEmpty():
            return costs
        again = wrong.withColumnsRenamed({"after": "guess", "start": "guessed", "wanted": "after"})
        again = _mapped(
            again, {"start": "array<int>"},
            lambda codes, after, guess, guessed, **_: (corrected_start(codes, tuple(after), tuple(guess), tuple(guessed)),),
        )
        right = known.filter("wanted is null or wanted = after").select(costs.columns)
        costs = staged(right.union(again.select(costs.columns)), "chunk-costs")


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each chunk is entered; chunks arrive in order, each with the states it leads to."""
    now, state = None, 0
    for batch in batches:
        states = []
        for conv, leads in zip(batch.column("conv_id").to_pylist(), batch.column("leads").to_pylist()):
            state = state if conv == now else 0
            states.append(state)
            now, state = conv, leads[state]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"), pa.array(states, pa.int32())], names=["conv_id", "chunk", "state"])


def _traced(chunks: DataFrame) -> DataFrame:
    """Settled chunks with their cheapest edits."""
    single = chunks.filter("chunk = 0 and last").withColumn("state", F.lit(0))
    several = chunks.filter("chunk > 0 or not last")
    leads = _mapped(
        several.select("conv_id", "chunk", "codes", "after", "last"), {"leads": "array<int>"},
        lambda codes, after, last, **_: ([trace(codes, tuple(after), s, last)[-1] for s in range(4)],),
    )
    leads = leads.select("conv_id", "chunk", "leads").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    several = several.join(leads.mapInArrow(_entered, "conv_id bigint, chunk bigint, state int"), ["conv_id", "chunk"])
    new = {"audit": "string", "speakers": "string", "places": "array<int>", "cost": "bigint", "illegal": "bigint"}

    def row(codes, after, state, last, earlier, **_):
        who = [_CODES.index(c) % 4 for c in earlier + codes]
        # Only system-user, user-assistant and assistant-user may follow each other.
        illegal = sum(b < _USER or a == 0 or _NEXT[a] != b for a, b in zip(who, who[1:]))
        return *trace(codes, tuple(after), state, last)[:4], illegal

    return _mapped(single.union(several.select(single.columns)), new, row)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored), and its repair.

    The first table has a row for each conversation: ``conv_id``; ``gaps``, turn numbers missing between the smallest and largest; ``blank``, ``duplicate`` and
    ``truncated``, turns by their first fault (no text; role and text seen before; not ended by a full stop, exclamation or question mark); ``illegal``, neighbouring turns whose
    speakers can't follow each other; ``cost`` and ``audit``, the price and initials of the cheapest edits (Delete, Insert, Keep, Rerole), the least in ASCII order among equals.
    Blank and duplicate turns are always deleted.

    The second table has the edits: ``conv_id``, ``step`` (ascending), ``edit``, and the ``role`` and ``text`` that the edit leaves, both null for a deletion.

    ``conversations`` lists ids that may have no turns; these have zeros and an empty audit.  Turns go by ``turn``, null first, equal ones by role and text.  A null role or text is
    empty.  Rows without a ``conv_id`` are left out.  No conversations give no rows.
    """
    placed = numbered_turns(turns)
    found = staged(faults(placed), "found-faults")
    edited = staged(_traced(_settled(_chunks(found, chunk_turns))), "chunk-edits")

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = [F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")]
    report = found.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *counts)
    in_order = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    repairs = edited.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(in_order["audit"], "").alias("audit"))
    report = report.join(repairs, "conv_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        report = ids.join(report, "conv_id", "full").fillna(0).fillna("", ["audit"])

    letters = [F.split(c, "").alias(c) for c in ("audit", "speakers")]
    steps = edited.select("conv_id", "chunk", F.posexplode(F.arrays_zip(*letters, F.col("places").alias("places"))).alias("n", "e"))
    steps = steps.select(
        "conv_id", (F.col("chunk") * 4 * chunk_turns + F.col("n")).alias("step"), F.col("e.audit").alias("edit"), F.col("e.speakers").alias("speaker"),
        (F.col("chunk") * chunk_turns + F.col("e.places")).alias("position"),
    )
    given = steps.filter("edit in ('K', 'R')").join(placed.select("conv_id", "position", "role", "text"), ["conv_id", "position"])
    fresh = steps.filter("edit not in ('K', 'R')").withColumns({"role": F.lit(None).cast("string"), "text": F.when(F.col("edit") == "I", "")})
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("speaker") == "u", "user").when(F.col("speaker") == "a", "assistant")
    columns = ["conv_id", "step", "edit", role.alias("role"), "text"]
    return report, given.select(columns).union(fresh.select(columns))


def with_repaired_hashes(report: DataFrame, edits: DataFrame) -> DataFrame:
    """``report`` with ``repaired_sha256``: the hash of the repaired turns as ``role:text``, joined by line breaks."""
    pieces = edits.filter("edit <> 'D'").withColumn("piece", F.concat("role", F.lit(":"), "text"))
    hashes = joined_sha256(pieces, ["conv_id"], "step", "\n").withColumnRenamed("sha256", "repaired_sha256")
    return report.join(hashes, "conv_id", "left").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
