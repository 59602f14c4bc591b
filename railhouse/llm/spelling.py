"""Words that are probably misspellings of more frequent ones.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A word that is much rarer than its most frequent near word is taken
for a variant of it.

Near words are found by composing automata: the minimised acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again.
What that composition accepts are the pairs of near words.

The vocabulary is dealt out by the state that an acceptor reaches from its
initial state with half a word. An edit leaves the first or the second half of a
word untouched, so each word is read from both ends, and any two near words
start from the same state in one of the two readings. Each state's words are an
acceptor of their own, so tasks share nothing and no task holds the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.llm.storage import saved

#: Shortest word, and fewest occurrences, to be part of the vocabulary.
LETTERS, OCCURRENCES = 6, 5
#: How many times as frequent a word must be to count as the right spelling of another.
RATIO = 5
#: Distinct words that a task counts before it hands them on.
WORDS_HELD = 200_000
#: Readings of words that one task turns into acceptors at a time.
READINGS = 20_000

#: Latin letters as Latin-1 bytes, with A-Z in lower case and all other characters as spaces.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def frame() -> pd.DataFrame:
        words = [(w.decode("latin-1"), n) for w, n in held.items()]
        return pd.DataFrame(words, columns=["word", "n"], dtype=None if words else object)

    held: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            if text:
                held.update(text.encode("latin-1", "replace").translate(_LETTERS).split())
            if len(held) > WORDS_HELD:
                yield frame()
                held.clear()
    yield frame()


def vocabulary(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """word and n (occurrences) of the words in column ``text``.

    A word is a run of the characters A-Z, a-z and U+00C0 to U+00FF, with only
    A-Z in lower case, of at least ``letters`` letters and found at least
    ``occurrences`` times. NULL and empty texts have none; repeated rows count
    each time.
    """
    counted = docs.select("text").mapInPandas(_count_words, "word string, n long")
    return (
        counted.filter(F.length("word") >= letters)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= occurrences)
    )


class Acceptor:
    """The smallest deterministic automaton that accepts some sorted, distinct words.

    States are numbers. ``arcs`` lists each state's letters with the states
    they lead to, and ``ends`` tells whether a word may end there.
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.ends: list[bool] = []
        self._known: dict[tuple, int] = {}

    def _state(self, ends: bool, arcs: dict[str, int]) -> int:
        """The state with this future; equal ones are one state."""
        future = (ends, *arcs.items())
        if future not in self._known:
            self._known[future] = len(self.arcs)
            self.arcs.append(arcs)
            self.ends.append(ends)
        return self._known[future]

    def add(self, words: list[str]) -> int:
        """Add sorted, distinct words under an initial state of their own, which is returned."""
        # The path of the latest word; states on it may still get arcs.
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        latest = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(*path.pop())
                path[-1][1][latest[len(path) - 1]] = state

        for word in words:
            shared = 0
            while shared < min(len(word), len(latest)) and word[shared] == latest[shared]:
                shared += 1
            close(shared)
            path.extend((False, {}) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            latest = word
        close(0)
        return self._state(*path.pop())

    def _both(self, one: int, other: int) -> Iterator[str]:
        """Every ending that is accepted from either of two states."""
        waiting = [(one, other, "")]
        while waiting:
            one, other, read = waiting.pop()
            if self.ends[one] and self.ends[other]:
                yield read
            theirs = self.arcs[other]
            for letter, state in self.arcs[one].items():
                if letter in theirs:
                    waiting.append((state, theirs[letter], read + letter))

    def near_pairs(self, initial: int) -> Iterator[tuple[str, str]]:
        """Every pair of words under ``initial`` that one edit turns into each other, once; the longer word first.

        Runs the composition of this acceptor, the one-edit transducer and this
        acceptor: both sides read the same letters to one state, part there by
        the edit, and go on with the same letters again.
        """
        waiting = [(initial, "")]
        while waiting:
            state, read = waiting.pop()
            arcs = list(self.arcs[state].items())
            for i, (letter, after) in enumerate(arcs):
                waiting.append((after, read + letter))
                # A letter doubled by an insertion could be either of the two; the first counts.
                if not read.endswith(letter):
                    for rest in self._both(after, state):
                        yield read + letter + rest, read + rest
                for other, beside in arcs[:i]:
                    for rest in self._both(after, beside):
                        yield read + letter + rest, read + other + rest


def _near_in_readings(readings: pd.DataFrame) -> pd.DataFrame:
    """For each word with near words in these readings: how many, and the most frequent."""
    acceptor = Acceptor()
    found: dict[str, list] = {}
    for (shorter, half), group in readings.groupby(["shorter", "half"], sort=False):
        if len(group) < 2:
            continue
        spelled = dict(zip(group["rest"], zip(group["word"], group["n"])))
        backwards = half[0] == "<"
        kept = shorter // 2
        for a, b in acceptor.near_pairs(acceptor.add(sorted(spelled))):
            (one, n), (other, m) = spelled[a], spelled[b]
            # Longer pairs are found among longer words, and pairs that share both halves from the front.
            if min(len(one), len(other)) != shorter or (backwards and one[:kept] == other[:kept]):
                continue
            for word, near in ((one, (-m, other)), (other, (-n, one))):
                held = found.setdefault(word, [0, near])
                held[0] += 1
                held[1] = min(held[1], near)
    return pd.DataFrame(
        [(word, n, -best[0], best[1]) for word, (n, best) in found.items()], columns=["word", "n_near", "near_n", "near"]
    )


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near and near_n: how many near words it has, and the most frequent one with its n.

    ``words`` holds distinct words with their n. Words without near words have
    no row; of equally frequent ones the first in code-point order is given.
    """
    bins = max(1, 4 * words.count() // READINGS)
    # Of two near words the shorter one has length ``shorter``, the other the same or one more.
    sized = words.withColumn("shorter", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    readings = sized.select(
        "word",
        "n",
        "shorter",
        F.inline(
            F.expr(
                "array(struct('>' || left(word, shorter div 2) as half, substr(word, shorter div 2 + 1) as rest),"
                " struct('<' || right(word, shorter - shorter div 2) as half,"
                " reverse(left(word, length(word) - shorter + shorter div 2)) as rest))"
            )
        ),
    )
    found = (
        readings.groupBy(F.pmod(F.xxhash64("shorter", "half"), F.lit(bins)).alias("bin"))
        .applyInPandas(_near_in_readings, "word string, n_near long, near_n long, near string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", "best.near_n")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """word and root: the last word that up to ``steps`` forms lead to, in rounds that double the way."""
    reached = forms.select("word", F.col("form").alias("root"))
    done = 1
    while done < steps:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = saved(reached.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
        done *= 2
    return reached


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group a vocabulary (word, n) by the spelling that each word is probably a variant of.

    Returns word; form, its most frequent near word if that is at least
    ``ratio`` times as frequent, else NULL; root, the last word that forms lead
    to, itself if it has none; n; n_near, the number of near words; and form_n,
    the form's n. Words must be distinct and not NULL; an empty vocabulary
    gives no rows; other columns are ignored.
    """
    words = saved(words.select("word", "n"))
    near = near_words(words)
    found = saved(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("near_n") >= ratio * F.col("n"), F.struct("near", "near_n")).alias("_form"),
        )
    ).select("word", "n", "n_near", F.col("_form.near").alias("form"), F.col("_form.near_n").alias("form_n"))
    # Each step multiplies n, which bounds the way to a root.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = 0
    while least and least * ratio**steps < most:
        steps += 1
    roots = _roots(found.filter("form is not null"), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
