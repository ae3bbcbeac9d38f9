"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation starts with a system turn or none, then user and assistant take turns, and
the assistant has the last word. The cheapest edits that lead there are found by dynamic
programming over the four places in that pattern.

Rows are dealt out by conversation and sorted by turn, and each task reads them as a stream: the
state goes on from one Arrow batch to the next. Only the turns of the conversation that a batch
ends in are held back, with two bytes per turn that say how each state was reached. Both move to
disk once they are large.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Costs of an edit, and of a cut-off turn that stays.
DELETE, CHANGE_ROLE, INSERT, CUT_OFF = 4, 3, 3, 3
#: First letters of the roles, in the order of their codes; 0 stands for any other.
ROLES = " sua"
USER, ASSISTANT = 2, 3
#: Places in the pattern: nothing yet, after the system turn, after a user's, after an assistant's; and where a role leads.
START = 0
LEADS = [{1: 1, USER: 2}, {USER: 2}, {ASSISTANT: 3}, {USER: 2}]
#: Turns to insert behind the last one, by place.
MISSING = [(), (USER, ASSISTANT), (ASSISTANT,), ()]
KEEP, CHANGE, REMOVE, ABSENT = range(4)
FAULTS = ["", "blank", "duplicate", "truncated"]
#: Bytes of a held conversation that stay in memory.
SPILL_BYTES = 16 << 20
ROW_FIELDS = "place long, turn long, edit string, role string, text string, fault string, cost int, gap long, illegal boolean"


class Steps:
    """Steps of the dynamic programme, worked out once each.

    A setting is the cost of each place, less the lowest, and the order of the edit letters that lead there. As few
    settings exist, a turn costs one look-up. ``back`` tells for each step and place the place before and the edit.
    """

    def __init__(self):
        self.settings: list[tuple] = [((0, 0), None, None, None)]
        self.back: list[list] = []
        self.known: dict[tuple[int, int], tuple[int, int]] = {}

    def take(self, setting: int, turn: int) -> tuple[int, int]:
        """Number of the step and the next setting for a turn: its role's code + 4 x its fault, or -1 for an absent one."""
        found = self.known.get((setting, turn))
        if found is None:
            found = self.known[setting, turn] = self.work_out(setting, turn)
        return found

    def work_out(self, setting: int, turn: int) -> tuple[int, int]:
        best: list = [None] * 4
        for place, reached in enumerate(self.settings[setting]):
            if reached is not None:
                for to, cost, letters, edit in options(place, turn):
                    option = (reached[0] + cost, reached[1], letters, place, edit)
                    if best[to] is None or option < best[to]:
                        best[to] = option
        lowest = min(option[0] for option in best if option)
        order = sorted(option[1:3] for option in best if option)
        following = tuple(option and (option[0] - lowest, order.index(option[1:3])) for option in best)
        if following not in self.settings:
            self.settings.append(following)
        self.back.append([option and option[3:] for option in best])
        return len(self.back) - 1, self.settings.index(following)

    def last_place(self, setting: int) -> int:
        """Where the cheapest edits end, of equal ones those whose letters come first."""
        ends = [(reached[0] + INSERT * len(MISSING[place]), reached[1], place) for place, reached in enumerate(self.settings[setting]) if reached]
        return min(ends)[2]


def options(place: int, turn: int) -> Iterator[tuple[int, int, str, int]]:
    """Ways to go on from a place over a turn: next place, cost, edit letters and edit.

    An edit is one of the four kinds + 4 if a turn is inserted before, + 8 if the assistant's, + 16 if the assistant gets the turn.
    """
    if turn < 0:
        yield place, 0, "", ABSENT
        return
    fault, role = divmod(turn, 4)
    yield place, DELETE, "D", REMOVE
    if fault in (1, 2):
        return
    extra = CUT_OFF if fault == 3 else 0
    added = ASSISTANT if place == 2 else USER
    for start, cost, letters, edit in ((place, extra, "", 0), (LEADS[place][added], extra + INSERT, "I", 4 + 8 * (added == ASSISTANT))):
        if role in LEADS[start]:
            yield LEADS[start][role], cost, letters + "K", edit + KEEP
        given = ASSISTANT if start == 2 else USER
        yield LEADS[start][given], cost + CHANGE_ROLE, letters + "R", edit + CHANGE + 16 * (given == ASSISTANT)


def walk_back(steps: Steps, taken: array, place: int) -> tuple[np.ndarray, int]:
    """Edits of the turns behind the steps ``taken``, and the place before them."""
    edits = np.zeros(len(taken), np.uint8)
    for at in range(len(taken) - 1, -1, -1):
        place, edits[at] = steps.back[taken[at]][place]
    return edits, place


def edited(rows: pa.RecordBatch, edits: np.ndarray, ends: np.ndarray, starts: np.ndarray, place: int = 0) -> pa.RecordBatch:
    """One row per edit. ``ends`` has the number of turns to insert behind each row; ``starts`` marks first rows, and the others go on from ``place``."""
    before = edits >> 2 & 1
    width = 1 + before + ends
    own = np.cumsum(width) - ends - 1
    taken = np.full(width.sum(), -1)
    taken[own] = np.arange(len(own))
    owner = np.repeat(np.arange(len(own)), width)
    first = np.maximum.accumulate(np.where(starts, own - before, -1))
    places = np.arange(len(taken)) - np.where(first < 0, -place, first)[owner]
    kind, role = np.full(len(taken), 4), np.zeros(len(taken), np.int64)
    kind[own] = edits & 3
    role[own] = np.where(edits & 3 == CHANGE, USER + (edits >> 4 & 1), 0)
    role[own[before == 1] - 1] = USER + (edits[before == 1] >> 3 & 1)
    role[own[ends == 1] + 1] = ASSISTANT
    role[own[ends == 2] + 1], role[own[ends == 2] + 2] = USER, ASSISTANT
    own_rows = rows.take(pa.array(taken, mask=taken < 0))
    fault = pc.fill_null(own_rows["fault"], 0).to_numpy(False)
    cost = np.array([0, CHANGE_ROLE, DELETE, 0, INSERT])[kind] + np.where((fault == 3) & (kind <= CHANGE), CUT_OFF, 0)
    return pa.RecordBatch.from_arrays(
        [
            rows["key"].take(pa.array(owner)),
            pa.array(places),
            own_rows["turn"],
            pa.array(["K", "R", "D", None, "I"]).take(pa.array(kind)),
            pc.if_else(pa.array(role == 0), own_rows["role"], pa.array(["", "", "user", "assistant"]).take(pa.array(role))),
            pc.if_else(pa.array(kind == 4), "", own_rows["text"]),
            pa.array([None, *FAULTS[1:]]).take(pa.array(fault)),
            pa.array(cost.astype(np.int32)),
            pc.fill_null(own_rows["gap"], 0),
            pc.fill_null(own_rows["illegal"], False),
        ],
        names=["key", *[field.split()[0] for field in ROW_FIELDS.split(", ")]],
    )


class Held:
    """The conversation that a batch ends in: its rows and steps so far, in memory until they are large."""

    def __init__(self, rows: pa.RecordBatch):
        self.key, self.setting = rows["key"][0], START
        self.rows, self.taken = SpooledTemporaryFile(SPILL_BYTES), SpooledTemporaryFile(SPILL_BYTES)
        self.writer = pa.ipc.new_stream(self.rows, rows.schema)
        self.sizes: list[int] = []

    def add(self, steps: Steps, rows: pa.RecordBatch) -> None:
        taken, self.setting = run_steps(steps, rows["turn_code"].to_pylist(), self.setting)
        self.taken.write(taken.tobytes())
        self.writer.write_batch(rows)
        self.sizes.append(len(taken))

    def finish(self, steps: Steps) -> Iterator[pa.RecordBatch]:
        """Walk back over the steps, leaving edits in their place, then give out the rows in order."""
        self.writer.close()
        self.rows.seek(0)
        place = steps.last_place(self.setting)
        behind, end = len(MISSING[place]), sum(self.sizes)
        for size in reversed(self.sizes):
            end -= size
            self.taken.seek(2 * end)
            edits, place = walk_back(steps, array("H", self.taken.read(2 * size)), place)
            self.taken.seek(2 * end)
            self.taken.write(edits.astype(np.uint16).tobytes())
        self.taken.seek(0)
        count = 0
        for at, rows in enumerate(pa.ipc.open_stream(self.rows)):
            edits = np.frombuffer(self.taken.read(2 * rows.num_rows), np.uint16).astype(np.uint8)
            ends, starts = np.zeros(len(edits), np.int64), np.zeros(len(edits), bool)
            starts[0] = at == 0
            if at == len(self.sizes) - 1:
                ends[-1] = behind
            part = edited(rows, edits, ends, starts, count)
            count += part.num_rows
            yield part
        self.rows.close()
        self.taken.close()


def run_steps(steps: Steps, turns: list[int], setting: int = START) -> tuple[array, int]:
    taken = array("H")
    for turn in turns:
        number, setting = steps.take(setting, turn)
        taken.append(number)
    return taken, setting


def run_bounds(keys: pa.Array) -> np.ndarray:
    """Where runs of equal neighbours start, and the end."""
    return np.append(0, pc.run_end_encode(keys).run_ends.to_numpy(False)).astype(np.int64)


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps, held = Steps(), None
    for rows in batches:
        if not rows.num_rows:
            continue
        bounds = run_bounds(rows["key"])
        if held and held.key == rows["key"][0] or held and not held.key.is_valid and not rows["key"][0].is_valid:
            held.add(steps, rows.slice(0, bounds[1]))
            bounds = bounds[1:]
            if len(bounds) == 1:
                continue
        if held:
            yield from held.finish(steps)
        turns = rows["turn_code"].to_pylist()
        edits, ends, starts = [], np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, bool)
        starts[bounds[:-1]] = True
        for start, end in zip(bounds[:-2].tolist(), bounds[1:-1].tolist()):
            taken, setting = run_steps(steps, turns[start:end])
            place = steps.last_place(setting)
            ends[end - 1] = len(MISSING[place])
            edits.append(walk_back(steps, taken, place)[0])
        if edits:
            whole = slice(bounds[0], bounds[-2])
            yield edited(rows.slice(bounds[0], bounds[-2] - bounds[0]), np.concatenate(edits), ends[whole], starts[whole])
        held = Held(rows)
        last = rows.slice(bounds[-2])
        held.key = last["key"][0]
        held.add(steps, last)
    if held:
        yield from held.finish(steps)


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", removed: Column | None = None) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row per edit in order.

    ``edit`` is K for a kept turn, R for one that gets the other role, D for a deleted and I for an inserted, empty one.
    Of equally cheap edits those come whose letters are first in the alphabet. Beside it stand the turn's ``role`` and
    ``text`` after the edit (a deleted turn's own), its ``fault``, the edit's ``cost``, ``gap``, the number of turn
    numbers missing before it, and ``illegal``, whether its own role may not follow the one before.

    Turns are taken by number, null first, equal ones by role and text. A blank turn and one whose role and text were
    there before have to go. Missing roles and texts count as empty, and a role with another initial than s, u or a has to
    change. Rows that meet ``removed`` (deleted messages, say) take no part: their edit, role and text are null. A null key
    is a conversation of its own. Other columns are not returned. A conversation's rows come together and in order, as long
    as no shuffle follows.
    """
    gone = F.coalesce(removed, F.lit(False)) if removed is not None else F.lit(False)
    facts = rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"), gone.alias("gone"))
    facts = facts.repartition("key")
    same = Window.partitionBy("key", "gone", "role", "text").orderBy(F.asc_nulls_first("turn"))
    repeated = facts.withColumn("copy", F.row_number().over(same) > 1)
    by_turn = [F.asc_nulls_first("turn"), "role", "text"]
    order = Window.partitionBy("key", "gone").orderBy(*by_turn)
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    missing = F.try_subtract(F.try_subtract("turn", F.lag("turn").over(order)), F.lit(1))
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 1).when(F.col("copy"), 2).when(~ended, 3).otherwise(0)
    code = F.when(initial == "", 0).otherwise(F.greatest(F.instr(F.lit(ROLES), initial) - 1, F.lit(0)))
    present = ~F.col("gone")
    judged = repeated.select(
        "key",
        "gone",
        "turn",
        F.when(present, F.col("role")).alias("role"),
        F.when(present, F.col("text")).alias("text"),
        F.when(present, fault).otherwise(0).alias("fault"),
        F.when(present, F.greatest(missing, F.lit(0))).otherwise(0).cast("long").alias("gap"),
        (present & F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))).alias("illegal"),
        F.when(present, code + 4 * fault).otherwise(-1).alias("turn_code"),
    )
    ordered = judged.sortWithinPartitions("key", "gone", *by_turn)
    fields = StructType([StructField("key", rows.schema[key].dataType), *StructType.fromDDL(ROW_FIELDS).fields])
    repaired = ordered.mapInArrow(repair_batches, fields)
    return repaired.select(F.col("key").alias(key), *fields.names[1:])


def summarise_repairs(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``, in the order in which that returns them.

    ``gaps``, ``blank``, ``duplicate``, ``truncated`` and ``illegal`` count what was wrong, ``cost`` is that of the edits,
    ``audit`` has their letters, and ``repaired_sha256`` is the hash of the repaired turns as lines ``role:text``.
    """
    sums = ["gaps", *FAULTS[1:], "illegal", "cost"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # key, sums, letters and hash of the conversation that the batch before ended in
        for rows in batches:
            if not rows.num_rows:
                continue
            bounds = run_bounds(rows["key"])
            faults = [pc.fill_null(pc.equal(rows["fault"], name), False) for name in FAULTS[1:]]
            numbers = np.stack([x.cast(pa.int64()).to_numpy(False) for x in (rows["gap"], *faults, rows["illegal"], rows["cost"])])
            numbers = np.add.reduceat(numbers, bounds[:-1], axis=1).T
            letters, roles, texts = (rows[name].to_pylist() for name in ("edit", "role", "text"))
            keys = rows["key"].take(pa.array(bounds[:-1])).to_pylist()
            done = []
            for found, own, start, end in zip(keys, numbers, bounds.tolist(), bounds[1:].tolist()):
                if last is None or last[0] != found:
                    done += [last] if last else []
                    last = [found, np.zeros(len(sums), np.int64), [], sha256(), False]
                last[1] = last[1] + own
                last[2].append("".join(x for x in letters[start:end] if x))
                lines = [f"{roles[at]}:{texts[at]}" for at in range(start, end) if letters[at] in ("K", "R", "I")]
                if lines:
                    last[3].update((last[4] * "\n" + "\n".join(lines)).encode())
                    last[4] = True
            yield summaries(done, rows["key"].type)
        if last:
            yield summaries([last], rows["key"].type)

    def summaries(done: list, kind: pa.DataType) -> pa.RecordBatch:
        columns = [pa.array([x[1][at] for x in done], pa.int64()) for at in range(len(sums))]
        found = [pa.array([x[0] for x in done], kind), *columns, pa.array(["".join(x[2]) for x in done], pa.string()), pa.array([x[3].hexdigest() for x in done], pa.string())]
        return pa.RecordBatch.from_arrays(found, names=["key", *sums, "audit", "repaired_sha256"])

    counted = StructType.fromDDL(", ".join(f"{name} long" for name in sums) + ", audit string, repaired_sha256 string")
    named = edits.withColumnRenamed(key, "key")
    found = named.mapInArrow(summarise, StructType([named.schema["key"], *counted.fields]))
    return found.withColumnRenamed("key", key)
