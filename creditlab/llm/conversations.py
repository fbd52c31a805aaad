"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system message and then pairs of a user's and an
assistant's message. Turns may be kept, deleted or given another role, and empty messages inserted.
The edits are the shortest path through a graph of turns and expected roles. A path's weight is one
integer: its high digits hold the cost, the lower ones spell the edits from the left, with zeros behind
the end. So the least integer is the cheapest repair, and of equally cheap ones the alphabet's first.

Texts are not needed for that. Each turn becomes one character for its role and fault; sorted ranges
of all turns are spelled in parallel, and a conversation of any length is a string of characters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from creditlab.llm.batches import importable
from creditlab.session import stored

# ASCII white space; texts of nothing else are blank.
BLANKS = " \t\n\x0b\x0c\r"

# A turn's first fault, and the letter of its role; others than s, u and a never fit. A turn's character
# is both numbers in one.
FAULTS = FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
INITIALS = "sua"
OTHER = len(INITIALS)
FIRST = ord("A")

# What is expected next: anything, a user after a system message, an assistant, or a user or the end.
START, GREETED, ASKED, ANSWERED = range(4)
NEXT = {START: {"s": GREETED, "u": ASKED}, GREETED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
# The one role that may be given or inserted, and the inserts that complete a conversation.
GIVEN = {START: "u", GREETED: "u", ASKED: "a", ANSWERED: "u"}
ENDING = {START: "", GREETED: "II", ASKED: "I", ANSWERED: ""}
ROLES = {"u": "user", "a": "assistant"}

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
# Digits of the edits, in the order of the alphabet; 0 stands behind the end.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
BITS = 3

# Turns whose edits one integer spells; after them, the paths' ranks stand for what was spelled.
BLOCK = 32
# Characters of a conversation in one row between the two steps.
SPELLED = 100_000


def _steps(symbol: int, state: int) -> list[tuple[int, int, str]]:
    """Edits that take in one turn, after two inserts at most: next state, cost and letters."""
    initial, fault = symbol // len(FAULTS), symbol % len(FAULTS)
    steps, before = [], ""
    for _ in range(3):
        cost = len(before) * COSTS["I"]
        steps.append((state, cost + COSTS["D"], before + "D"))
        if fault not in (BLANK, DUPLICATE):
            cost += fault == TRUNCATED
            if initial != OTHER and INITIALS[initial] in NEXT[state]:
                steps.append((NEXT[state][INITIALS[initial]], cost, before + "K"))
            steps.append((NEXT[state][GIVEN[state]], cost + COSTS["R"], before + "R"))
        state, before = NEXT[state][GIVEN[state]], before + "I"
    return steps


STEPS = [[_steps(symbol, state) for state in NEXT] for symbol in range(len(FAULTS) * (OTHER + 1))]


def _spelled(letters: str) -> int:
    digits = 0
    for letter in letters:
        digits = digits << BITS | DIGITS[letter]
    return digits


PRICED = [
    [[(after, cost, _spelled(letters), len(letters)) for after, cost, letters in steps] for steps in states] for states in STEPS
]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits of a conversation's characters."""
    best, trail = {START: 0}, []  # weight by state: cost, then the rank of what was spelled before
    width = BITS * 3 * BLOCK  # every turn has three letters at most
    for start in range(0, len(symbols), BLOCK):
        entered = sorted(best, key=lambda state: best[state] & 3)
        # The rank of the path so far stands between cost and letters.
        paths = {state: (best[state] << width, 0) for state in best}
        for symbol in symbols[start : start + BLOCK]:
            reached: dict[int, tuple[int, int]] = {}
            for state, (weight, used) in paths.items():
                for after, cost, letters, more in PRICED[ord(symbol) - FIRST][state]:
                    end = used + more
                    path = weight + (cost << width + 2) + (letters << width - BITS * end), end
                    if after not in reached or path < reached[after]:
                        reached[after] = path
            paths = reached
        trail.append((entered, paths, width))
        low = (1 << width + 2) - 1
        ranks = {weight: rank for rank, weight in enumerate(sorted({weight & low for weight, _ in paths.values()}))}
        best = {state: weight >> width + 2 << 2 | ranks[weight & low] for state, (weight, _) in paths.items()}
    return _read_back(best, trail)


def _letters(weight: int, used: int, width: int) -> str:
    return "".join(" DIKR"[weight >> width - BITS * (i + 1) & 7] for i in range(used))


def _read_back(best: dict[int, int], trail: list) -> tuple[int, str]:
    """The cheapest complete path's cost and letters, from its last block to its first."""
    found = []
    for last, weight in best.items():
        pieces, state = [ENDING[last]], last
        for entered, paths, width in reversed(trail):
            spelled, used = paths[state]
            pieces.append(_letters(spelled, used, width))
            state = entered[spelled >> width & 3]
        found.append(((weight >> 2) + len(ENDING[last]) * COSTS["I"], "".join(reversed(pieces))))
    return min(found)


@lru_cache(200_000)
def usual_edits(symbols: str) -> tuple[int, str]:
    """The same, kept for later: short conversations often have the same characters."""
    return cheapest_edits(symbols)


def _turn_columns(turn: str, role: str, text: str) -> list[Column]:
    """What orders a conversation's turns: their number, role and text, by its start and digest."""
    texts = F.coalesce(F.col(text), F.lit(" "))
    return [
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.left(texts, F.lit(64)).alias("head"), F.md5(texts).alias("digest"),
    ]


ORDER = ["turn", "role", "head", "digest"]


def spelled_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Pieces of each conversation: `part` and `piece` order them, `symbols` has a character per turn.

    `low` and `high` are a piece's first and last turn number, `numbers` counts the different ones.
    """
    trimmed = F.rtrim(F.coalesce(F.col(text), F.lit(" ")), F.lit(BLANKS))
    fault = F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    rows = turns.select(F.col(conversation).alias("conversation"), *_turn_columns(turn, role, text), fault.alias("fault"))
    counted = rows.groupBy("conversation", *ORDER, "fault").agg(F.count("fault").alias("copies"))
    message = ["conversation", "role", "digest"]
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    first = counted.groupBy(*message).agg(F.min(place).alias("first")).select(*(F.col(x).alias(f"{x}_") for x in message), "first")
    same = [F.col(x).eqNullSafe(F.col(f"{x}_")) for x in message]
    initial = F.coalesce(F.expr(f"nullif(instr('{INITIALS}', nullif(left(role, 1), '')), 0)") - 1, F.lit(OTHER))
    again = ~F.col("first").eqNullSafe(place) & (F.col("fault") != BLANK)
    marked = counted.join(first, same).select(
        "conversation", *ORDER, "copies",
        (initial * len(FAULTS) + F.when(again, DUPLICATE).otherwise(F.col("fault"))).cast("int").alias("symbol"),
    )
    kind = marked.schema["conversation"].dataType
    ranges = stored(marked, "turns").repartitionByRange("conversation", *ORDER).sortWithinPartitions("conversation", *ORDER)

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece = TaskContext.get().partitionId(), 0
        done: list[tuple] = []
        now, symbols, held, numbers, low, high = None, [], 0, 0, None, None
        names = ["conversation", "part", "piece", "symbols", "numbers", "low", "high"]

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=arrow)
            done.clear()
            return made

        for rows in parts:
            arrow = pa.schema([
                ("conversation", rows.schema.field(0).type), ("part", pa.int32()), ("piece", pa.int64()), ("symbols", pa.string()),
                ("numbers", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
            ])
            for each, number, copies, symbol in zip(*(column.to_pylist() for column in rows.columns)):
                while copies:
                    if symbols and (each != now or held >= SPELLED):
                        done.append((now, part, piece, "".join(symbols), numbers, low, high))
                        piece, symbols, held, numbers, low, high = piece + 1, [], 0, 0, None, None
                    if number is not None and number != high:
                        numbers, low, high = numbers + 1, number if low is None else low, number
                    now, taken = each, 1
                    symbols.append(chr(FIRST + symbol))
                    if copies > 1 and symbol % len(FAULTS) in (BLANK, DUPLICATE):
                        taken = min(copies, SPELLED)
                        symbols.append(chr(FIRST + symbol) * (taken - 1))
                    elif copies > 1:
                        symbol += DUPLICATE - symbol % len(FAULTS)
                    held, copies = held + taken, copies - taken
            if len(done) >= 10_000:
                yield batch()
        if symbols:
            done.append((now, part, piece, "".join(symbols), numbers, low, high))
            yield batch()

    schema = f"conversation {kind.simpleString()}, part int, piece bigint, symbols string, numbers bigint, low bigint, high bigint"
    needed = ranges.select("conversation", F.col("turn").cast("bigint").alias("turn"), "copies", "symbol")
    return importable(needed).mapInArrow(run, schema)


def judge_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per conversation: its key, its faults, and the cheapest edits (`audit`) with their `cost`.

    `gaps` counts missing turn numbers. A turn's first fault counts: `blank` text, `duplicate` of an
    earlier role and text, or `truncated`, without a closing mark. `illegal` counts neighbours whose
    roles may not follow each other. In `audit`, K keeps a turn, R gives it the role that is due, D
    deletes it and I inserts an empty message. Blank and duplicate turns must be deleted; keeping a
    truncated one costs 1.

    Turns with one number stand by role and text, those without a number first. Null roles and texts
    count as one space, and turns without a key form one conversation. An empty table gives an empty one.
    """
    kind = turns.select(conversation).schema[0].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = [conversation, *counts, "audit"]
    pieces = spelled_turns(turns, conversation, turn, role, text)
    ordered = pieces.repartition("conversation").sortWithinPartitions("conversation", "part", "piece")

    def judged(pieces: list[tuple]) -> tuple:
        symbols = "".join(piece[3] for piece in pieces)
        faults, illegal = Counter(symbols), 0
        for (a, b), count in Counter(pairwise(symbols)).items():
            roles = tuple((ord(each) - FIRST) // len(FAULTS) for each in (a, b))
            illegal += count * (roles not in ((0, 1), (1, 2), (2, 1)))
        by_fault = [sum(n for each, n in faults.items() if (ord(each) - FIRST) % len(FAULTS) == fault) for fault in FAULTS]
        numbered = [piece[4:] for piece in pieces if piece[4]]
        numbers = sum(each[0] for each in numbered) - sum(a[2] == b[1] for a, b in pairwise(numbered))
        gaps = numbered[-1][2] - numbered[0][1] + 1 - numbers if numbered else 0
        cost, audit = (usual_edits if len(symbols) <= BLOCK else cheapest_edits)(symbols)
        return pieces[0][0], gaps, *by_fault[1:], illegal, cost, audit

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for part in parts:
            arrow = pa.schema([(conversation, part.schema.field(0).type), *((x, pa.int64()) for x in counts), ("audit", pa.string())])
            done = []
            for piece in zip(*(column.to_pylist() for column in part.columns)):
                if held and held[-1][0] != piece[0]:
                    done.append(judged(held))
                    held = []
                held.append(piece)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=arrow)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, judged(held)))], schema=arrow)

    schema = ", ".join([f"`{conversation}` {kind}", *(f"{name} bigint" for name in counts), "audit string"])
    return importable(ordered).mapInArrow(run, schema)


def _edited(turns: Iterator[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of each message of a repaired conversation, from its turns and their edits."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            initial = role[0] if edit == "K" else GIVEN[state]
            state = NEXT[state][initial]
            yield (role if edit == "K" else ROLES[initial]), text


def _repaired(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple[str, str]]]]:
    """Each conversation's key and repaired messages, read one by one from its edits and sorted turns."""
    rows = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
    for key, each in groupby(rows, itemgetter(0)):
        edits = next(each)[2]
        yield key, _edited(((role, text) for _, role, text in each), edits)


def _sorted_turns(turns: DataFrame, judged: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's edits, then its turns in order."""
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.lit(1).alias("kind"), *_turn_columns(turn, role, text),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    edits = judged.select(F.col(conversation).alias("conversation"), F.lit(0).alias("kind"), F.col("audit").alias("text"))
    both = edits.unionByName(rows, allowMissingColumns=True).repartition("conversation")
    return importable(both.sortWithinPartitions("conversation", "kind", *ORDER).select("conversation", "role", "text"))


def repaired_turns(
    turns: DataFrame, judged: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The messages of all repaired conversations, numbered by `place` from 0.

    `judged` is the result of judge_conversations for the same turns. Conversations left empty have no rows.
    """
    kind = turns.select(conversation).schema[0].dataType.simpleString()

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = ((key, place, *each) for key, found in _repaired(parts) for place, each in enumerate(found))
        while rows := list(islice(messages, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[conversation, "place", role, text])

    schema = f"`{conversation}` {kind}, place bigint, `{role}` string, `{text}` string"
    return _sorted_turns(turns, judged, conversation, turn, role, text).mapInArrow(run, schema)


def repaired_digests(
    turns: DataFrame, judged: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per conversation: its key and `repaired_sha256`, of its repaired messages as lines of `role:text`.

    Messages are digested one after another, so a conversation's length does not matter.
    """
    kind = turns.select(conversation).schema[0].dataType.simpleString()

    def digest(messages: Iterator[tuple[str, str]]) -> str:
        total, between = sha256(), b""
        for name, content in messages:
            total.update(between + f"{name}:{content}".encode())
            between = b"\n"
        return total.hexdigest()

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, digest(messages)) for key, messages in _repaired(parts))
        while rows := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[conversation, "repaired_sha256"])

    schema = f"`{conversation}` {kind}, repaired_sha256 string"
    return _sorted_turns(turns, judged, conversation, turn, role, text).mapInArrow(run, schema)
