"""Find licence notices by the Dice coefficient over word bigrams.

A notice may be a line, several paragraphs or a part of a line, so every run of
words that starts and ends with bigrams of a template is compared with it.
Texts that hold too few of a template's bigrams to match it anywhere are left
out at once.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from larkspur.llm.batches import annotate

_AS_IS = ("IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
          "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
          "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
          "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
          "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
          "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
          "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
          "POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. ")
#: Licence notices as they are commonly written, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF "
        "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
        "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "BSD-2-Clause": [_BSD + "THIS SOFTWARE " + _AS_IS],
    "BSD-3-Clause": [
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. THIS SOFTWARE "
        + _AS_IS],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
        "subject to the following restrictions"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."],
}
#: Names that short notices call a licence by.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal License"],
}
for _kind, _name, _versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                                ("LGPL", "Library General", ("2",)), ("AGPL", "Affero General", ("3",))):
    for _version in _versions:
        _licence = f"{_kind}-{_version if '.' in _version else _version + '.0'}"
        NAMES.setdefault(_licence, []).extend(
            [f"GNU {_name} Public License, version {_version}", f"GNU {_name} Public License v{_version}",
             f"GNU {_kind} v{_version}", f"{_kind}v{_version}"])
        TEMPLATES.setdefault(_licence, []).append(
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} "
            f"Public License as published by the Free Software Foundation, either version {_version} of the License, or "
            "(at your option) any later version.")
for _kind, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _scope = {"3.0": "Unported", "4.0": "International"}.get(_version, "Generic")
        NAMES[f"CC-{_kind}-{_version}"] = [
            f"CC {_kind} {_version}", f"Creative Commons {_name} {_version} License",
            f"Creative Commons {_name} {_version} {_scope} License"]
for _licence, _names in NAMES.items():
    TEMPLATES.setdefault(_licence, []).extend(
        f"{_start} the {_name}." if not _name.startswith(("CC", "Creative", "GPL", "LGPL", "AGPL"))
        else f"{_start} {'a ' * _name.startswith('Creative')}{_name}."
        for _name in _names for _start in ("Licensed under", "Released under", "This work is licensed under"))

#: Words that tell apart licences of one family.  A notice has the same ones as its template, and its numbers.
_VARIANTS = {"lesser", "library", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "sa", "nc", "nd",
             "simplified", "new", "modified"}
#: Words of short notices that say nothing of the licence; all others must be there in a text of up to so many bigrams.
_COMMON = set("licensed released under this work is the a license version v international generic unported".split())
_SHORT = 16
LEAST_DICE = 0.8
_WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:]))


def _needed_words(pairs: frozenset[tuple[str, str]], least: float) -> list[str]:
    """Words of which every text that matches the template has one.

    A match has at least least / (2 - least) of the template's bigrams, so it
    can't lack all words that together touch more than the rest of them.
    """
    words: list[str] = []
    for word in sorted({w for pair in pairs for w in pair}, key=lambda w: (-len(w), w)):
        words.append(word)
        if sum(a in words or b in words for a, b in pairs) > (1 - least / (2 - least)) * len(pairs):
            break
    return words


class _Template:
    def __init__(self, licence: str, text: str, least: float):
        words = _WORD.findall(text.lower())
        self.licence, self.pairs, self.size = licence, bigrams(text), len(words)
        self.variants = _VARIANTS.intersection(words)
        self.required = {w for w in words if w[-1].isdigit() or len(self.pairs) <= _SHORT and w not in _COMMON}
        # A match has at most so many bigrams, and at least so many of the template's.
        self.low = len(self.pairs) * least / (2 - least)
        self.high = max(len(self.pairs) * (2 - least) / least, self.size)


def _runs(template: _Template, words: list[str], hits: list[int], least: float) -> list[tuple]:
    """For each start the run of words most like the template: (-shared bigrams, -dice, licence, first, last word).

    ``hits`` are the places of the template's bigrams in the text.
    """
    found = []
    for k, start in enumerate(hits):
        seen, shared, best, at = set(), set(), None, start
        for i in range(k, len(hits)):
            hit = hits[i]
            if hit - start >= template.high:
                break
            seen.update(zip(words[at:hit + 1], words[at + 1:hit + 2]))
            shared.add((words[hit], words[hit + 1]))
            at = hit + 1
            dice = 2 * len(shared) / (len(seen) + len(template.pairs))
            if dice >= least and (best is None or dice > best[0] or dice == best[0] and at - start < template.size):
                best = dice, len(shared), at
        if best:
            inside = set(words[start:best[2] + 1])
            if template.required <= inside and inside & _VARIANTS == template.variants:
                found.append((-best[1], -best[0], template.licence, start, best[2]))
    return found


def scan(documents: DataFrame, text: str = "text", templates: dict[str, list[str]] | None = None,
         least: float = LEAST_DICE) -> DataFrame:
    """Replace the text by ``licences``: the notices in it, as (licence, dice, start, end) in characters.

    A run of words is a notice when its bigrams reach the Dice coefficient
    ``least`` with a template and it has the template's version, variant and name.  Of
    overlapping runs the one with most of a template's bigrams is given, then the
    one most like it, the first by name if tied.  A notice that fills its lines
    includes their punctuation.  A null or empty text has none.
    """
    known = [_Template(name, t, least) for name, texts in sorted((templates or TEMPLATES).items()) for t in texts]
    known = [t for t in known if t.pairs]
    needed = sorted({word for t in known for word in _needed_words(t.pairs, least)})
    holders = defaultdict(list)
    for number, template in enumerate(known):
        for pair in template.pairs:
            holders[pair].append(number)
    holders = dict(holders)

    def notices(value: str | None) -> list[dict]:
        small = (value or "").lower()
        if not any(word in small for word in needed):
            return []
        places = list(_WORD.finditer(value))
        words = [place[0].lower() for place in places]
        hits = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            for number in holders.get(pair, ()):
                hits[number].append(at)
        runs = []
        for number, at in hits.items():
            if len(at) >= known[number].low and len({(words[i], words[i + 1]) for i in at}) >= known[number].low:
                runs += _runs(known[number], words, at, least)
        taken, found = bytearray(len(words)), []
        for _, dice, licence, first, last in sorted(runs):
            if any(taken[first:last + 1]):
                continue
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            start, end = places[first].start(), places[last].end()
            line = value.rfind("\n", 0, start) + 1
            stop = value.find("\n", end)
            stop = len(value) if stop < 0 else stop
            if (first == 0 or places[first - 1].end() <= line) and (
                    last + 1 == len(places) or places[last + 1].start() >= stop):
                start, end = line, stop
            found.append({"licence": licence, "dice": -dice, "start": start, "end": end})
        return sorted(found, key=lambda x: x["start"])

    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int32()),
                               ("end", pa.int32())]))
    return annotate(documents, text, "licences array<struct<licence:string,dice:double,start:int,end:int>>",
                    lambda: lambda texts: [pa.array([notices(v) for v in texts.to_pylist()], kind)],
                    keep_text=False)
