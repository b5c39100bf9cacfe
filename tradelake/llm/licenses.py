"""Finding license texts and notices by template.

A template is license wording with markup: ``<<opt>>...<<end>>`` may be left out,
and ``<<var N>>`` stands for up to N words of any kind (a name, a year).  Each
template becomes an automaton over words.  It accepts a passage whose mandatory
wording matches exactly, whatever fills the marked regions.

One pass of a multi-pattern search over the normalised text finds where the
opening words of any template stand; only there does an automaton start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradelake.llm.text import plain_words, read_table, text_bytes

# Short phrases that name a license, with its family.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:<<opt>> 1.<<end>> Redistributions of source code must retain the above copyright notice,"
    " this list of conditions and the following disclaimer.<<opt>> 2.<<end>> Redistributions in binary form must reproduce"
    " the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
# The clause on endorsement, in either of its wordings, with its number.
_BSD_ENDORSEMENT = (
    "<<opt>><<opt>> {0}.<<end>> Neither the name <<var 20>> nor the names of <<var 8>> may be used to endorse or promote"
    " products derived from this software without specific prior written permission.<<end>>"
    "<<opt>><<opt>> {0}.<<end>> The name <<var 20>> may not be used to endorse or promote products derived"
    " from this software without specific prior written permission.<<end>>"
)
_BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY <<var 20>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE"
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var 20>> BE"
    " LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,"
    " PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON"
    " ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY"
    " WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Notices and full texts of public licenses.  A full text runs to its last mandatory word, so added or changed terms are not accepted.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License<<opt>>, Version<<end>> 2.0"],
    "gpl-2.0": [
        "GNU General Public License<<opt>> as published by the Free Software Foundation; either<<end>><<opt>>,<<end>> version 2"
    ],
    "gpl-3.0": [
        "GNU General Public License<<opt>> as published by the Free Software Foundation, either<<end>><<opt>>,<<end>> version 3"
    ],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0<<opt>> International<<end>> License"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0<<opt>> International<<end>> License"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0<<opt>> International<<end>> License"],
    "mit-notice": [
        "Released under the<<opt>> terms of the<<end>> MIT License",
        "Licensed under the<<opt>> terms of the<<end>> MIT License",
    ],
    "mit-text": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var 6>> (the \"Software\"), to deal"
        " in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,"
        " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished"
        " to do so, subject to the following conditions: The above copyright notice and this permission notice"
        "<<opt>> (including the next paragraph)<<end>> shall be included in all copies or substantial portions of the Software."
        " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE"
        " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var 20>> BE"
        " LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,"
        " OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ],
    "isc-text": [
        "Permission to use, copy, modify, and<<opt>>/or<<end>> distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        " THE SOFTWARE IS PROVIDED \"AS IS\" AND <<var 20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
        " INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var 20>> BE LIABLE FOR ANY SPECIAL,"
        " DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,"
        " WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR"
        " PERFORMANCE OF THIS SOFTWARE."
    ],
    "bsd-text": [_BSD_CONDITIONS + _BSD_ENDORSEMENT.format(3) + _BSD_DISCLAIMER],
    "bsd-advertising-text": [
        _BSD_CONDITIONS + "<<opt>> 3.<<end>> All advertising materials mentioning features or use of this software must display the"
        " following acknowledgement: This product includes software developed by <<var 30>>" + _BSD_ENDORSEMENT.format(4) + _BSD_DISCLAIMER
    ],
}

_MARKUP = re.compile(r"<<(opt|end|var \d+)>>")


@dataclass
class TemplateAutomaton:
    """States are numbered from 0; ``moves`` holds what each reads (a word, or None for any) and leads to."""

    label: str
    is_phrase: bool
    moves: list[list[tuple[bytes | None, int]]] = field(default_factory=lambda: [[]])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    opening: list[bytes] = field(default_factory=list)

    @classmethod
    def compiled(cls, label: str, template: str, is_phrase: bool = False) -> TemplateAutomaton:
        """The automaton of a template, which must begin with mandatory words."""
        own, opened, plain = cls(label, is_phrase), [], True
        for part in re.split(r"(<<.*?>>)", template):
            mark = _MARKUP.fullmatch(part)
            if part.startswith("<<") and not mark:
                raise ValueError(f"unknown markup {part}")
            if not mark:
                words = plain_words(part.encode())
                own.opening += words if plain else []
                for word in words:
                    own._read(word)
                continue
            plain = False
            if mark[1] == "opt":
                opened.append(len(own.moves) - 1)
            elif mark[1] == "end":
                own.skips[opened.pop()].append(len(own.moves) - 1)
            else:
                start = len(own.moves) - 1
                for _ in range(int(mark[1][4:])):
                    own._read(None)
                last = len(own.moves) - 1
                for state in range(start, last):
                    own.skips[state].append(last)
        if opened or not own.opening:
            raise ValueError("a template needs words at its start, and an end for each optional region")
        return own

    def _read(self, word: bytes | None) -> None:
        self.moves[-1].append((word, len(self.moves)))
        self.moves.append([])
        self.skips.append([])

    def _closed(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            new = set(self.skips[waiting.pop()]) - states
            states |= new
            waiting += new
        return states

    def accepted(self, words: list[bytes], at: int) -> int | None:
        """The end of the shortest accepted passage that starts with word ``at``, or None."""
        states, last = self._closed({0}), len(self.moves) - 1
        while last not in states:
            if at == len(words) or not states:
                return None
            states = self._closed({to for s in states for word, to in self.moves[s] if word is None or word == words[at]})
            at += 1
        return at


@dataclass
class LicenseScanner:
    """All templates behind one search for their opening words."""

    automata: list[TemplateAutomaton]

    def __post_init__(self) -> None:
        by_opening: dict[str, list[TemplateAutomaton]] = {}
        for a in self.automata:
            by_opening.setdefault(f" {b' '.join(a.opening).decode('latin-1')} ", []).append(a)
        self.search = ahocorasick.Automaton()
        for opening, own in by_opening.items():
            self.search.add_word(opening, (len(own[0].opening), own))
        if by_opening:
            self.search.make_automaton()

    def places(self, words: list[bytes]) -> list[tuple[TemplateAutomaton, int, int]]:
        """Every accepted passage: its template, first word and the word after its last."""
        if not words or not self.automata:
            return []
        line = b" " + b" ".join(words) + b" "
        found = list(self.search.iter(line.decode("latin-1")))
        if not found:
            return []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        out = []
        for last, (_, (n, automata)) in zip(np.searchsorted(gaps, [end for end, _ in found]).tolist(), found):
            ends = ((a, last - n, a.accepted(words, last - n)) for a in automata)
            out += [x for x in ends if x[2] is not None]
        return out


def compile_templates(templates: dict[str, list[str]], phrases: dict[str, str]) -> list[TemplateAutomaton]:
    """Automata of full templates and of phrases, which are templates without markup."""
    return [TemplateAutomaton.compiled(label, t) for label, texts in templates.items() for t in texts] + [
        TemplateAutomaton.compiled(label, phrase, is_phrase=True) for phrase, label in phrases.items()
    ]


_PLACES = "array<struct<label:string,phrase:boolean,first:bigint,end:bigint>>"


def _scan(automata: list[TemplateAutomaton], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(automata)
        for batch in batches:
            counts, places = [], []
            for text in text_bytes(batch):
                words = plain_words(text)
                counts.append(len(words))
                places.append([{"label": a.label, "phrase": a.is_phrase, "first": b, "end": e} for a, b, e in scanner.places(words)])
            columns = {"n_words": counts, "places": places}
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def find_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Per row of ``docs``: the ``keep`` columns, ``n_words``, and ``places`` where templates and phrases match.

    A place has the ``label``, whether it is a ``phrase``, and its ``first`` word and the word after it (``end``),
    counted from 0.  Overlapping places are all listed.  Only ``text`` and ``keep`` are read.  Null and
    empty texts have no words and no places; repeated rows each give a row; no rows give none.
    """
    source = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = source.select(*keep, F.lit(0).cast("long").alias("n_words"), F.array().cast(_PLACES).alias("places")).schema
    return source.mapInArrow(_scan(compile_templates(templates, phrases), to_arrow_schema(schema)), schema)


def _listed(places) -> F.Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or carries.

    ``score`` says how surely a license applies: 1 with a notice or full text, 0.5 with a bare mention, else 0.
    """
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("places", lambda p: p.phrase)
    first = F.transform(base, lambda p: p.first)
    whole = F.exists("places", lambda p: ~p.phrase)
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        _listed(base).alias("base_labels"),
        _listed("places").alias("labels"),
        F.when(whole, 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"),
    )
