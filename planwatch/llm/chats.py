"""Conversations from plain transcripts, with roles recovered by a hidden Markov model.

Each line of a transcript either starts a turn of some role or continues it.
What a line shows, such as a speaker marker, a question mark or a blank line
before it, depends on that hidden state, and states follow each other with
learnt probabilities.  The most probable path (Viterbi) names the speaker also
where a marker is missing.  Turns are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Something short that ends in a colon or stands in brackets, at the start of a line.
MARKER = re.compile(r"^\s*(?:<\|?([\w ]{1,20})\|?>|\[([\w ]{1,20})\]|\**([\w]{1,20})\**\s*:)\s*")
_SMOOTHING = 0.1


def marker_of(line: str) -> str:
    """The speaker marker of a line in lower case, empty if it has none."""
    found = MARKER.match(line)
    return next(filter(None, found.groups())).strip().lower() if found else ""


def line_features(lines: list[str]) -> list[tuple[str, ...]]:
    """What each line shows: its marker, how it ends, its length and whether it follows a blank line."""
    out, blank = [], True
    for line in lines:
        text = line.strip()
        size = "blank" if not text else "short" if len(text) < 80 else "long" if len(text) < 400 else "very long"
        out.append((f"marker {marker_of(line)}", "question" if text.endswith("?") else "other", size, f"after blank {blank}"))
        blank = not text
    return out


class RoleModel:
    """A hidden Markov model whose states are a role and whether a line starts its turn."""

    def __init__(self, transcripts: list[tuple[str, list[str]]]):
        """Counts over transcripts with the state of each line, such as ``+user`` for a start and ``user`` after it."""
        self.states = sorted({state for _, states in transcripts for state in states})
        place, size = {s: i for i, s in enumerate(self.states)}, len(self.states)
        first, follow = np.full(size, _SMOOTHING), np.full((size, size), _SMOOTHING)
        shown: dict[str, np.ndarray] = {}
        for text, states in transcripts:
            path = [place[s] for s in states]
            first[path[0]] += 1
            np.add.at(follow, (path[:-1], path[1:]), 1)
            for i, features in zip(path, line_features(text.split("\n")), strict=True):
                for feature in features:
                    shown.setdefault(feature, np.full(size, _SMOOTHING))[i] += 1
        for i, state in enumerate(self.states):  # no role continues a turn that another one started
            if not state.startswith("+"):
                first[i] = 0
                follow[[s.lstrip("+") != state for s in self.states], i] = 0
        with np.errstate(divide="ignore"):
            self.first, self.follow = np.log(first), np.log(follow / follow.sum(axis=1, keepdims=True))
        self.speakers = self._speakers(transcripts)
        totals = follow.sum(axis=1) + 1
        self.shown = {feature: np.log(counts / totals) for feature, counts in shown.items()}
        self.unseen = np.log(_SMOOTHING / totals)

    @staticmethod
    def _speakers(transcripts: list[tuple[str, list[str]]]) -> set[str]:
        """Markers that name a speaker: nearly all their lines start a turn, and they start one turn in a thousand or more."""
        turns, seen = Counter(), Counter()
        for text, states in transcripts:
            for line, state in zip(text.split("\n"), states, strict=True):
                marker = marker_of(line)
                seen[marker] += 1
                turns[marker] += state.startswith("+")
        return {m for m, n in turns.items() if m and n >= 0.9 * seen[m] and 1000 * n >= turns.total()}

    def path(self, lines: list[str]) -> list[str]:
        """The most probable state of each line."""
        seen = np.array([sum(self.shown.get(f, self.unseen) for f in features) for features in line_features(lines)])
        score, back = self.first + seen[0], []
        for row in seen[1:]:
            options = score[:, None] + self.follow
            back.append(options.argmax(axis=0))
            score = options.max(axis=0) + row
        at = [int(score.argmax())]
        for choice in reversed(back):
            at.append(int(choice[at[-1]]))
        return [self.states[i] for i in reversed(at)]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and content of each turn, without the speaker's marker; what only looks like one stays."""
        found: list[tuple[str, list[str]]] = []
        lines = text.split("\n")
        for line, state in zip(lines, self.path(lines), strict=True):
            if state.startswith("+"):
                named = marker_of(line) in self.speakers
                found.append((state[1:], [MARKER.sub("", line, count=1) if named else line]))
            else:
                found[-1][1].append(line)
        return [(role, "\n".join(content).strip()) for role, content in found]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in canonical form: a role tag, the content and an end tag."""
    return "".join(f"<|{role}|>\n{content}\n<|end|>\n" for role, content in turns)


def learn_roles(labelled: DataFrame, transcripts: int = 2000) -> RoleModel:
    """Learns from ``text`` and ``line_states``, one state a line, of up to about ``transcripts`` rows chosen by a hash."""
    labelled = labelled.where("text IS NOT NULL AND size(line_states) > 0").select("text", "line_states")
    share = min(1.0, transcripts / max(labelled.count(), 1))
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    return RoleModel([(text, states) for text, states in rows.collect() if len(states) == text.count("\n") + 1])


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``conv_id``, the ``roles`` of the turns in order, and the ``chat`` in canonical form.

    Null and blank transcripts have no turn and an empty chat.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.turns(text) if text and text.strip() and model.states else [] for text in batch.column(1).to_pylist()]
            roles = pa.array([[role for role, _ in turns] for turns in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), roles, pa.array(map(render, found), pa.string())], ["conv_id", "roles", "chat"])

    kind = transcripts.schema["conv_id"].dataType.simpleString()
    return transcripts.select("conv_id", "text").mapInArrow(parse, f"conv_id {kind}, roles array<string>, chat string")
