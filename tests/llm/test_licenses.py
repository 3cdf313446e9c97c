"""Whole license texts, as their authors publish them, and texts that differ from them in one condition."""

import random

import pytest

from cohortstats.llm.licenses import Scanner, compile_template, scan_licenses

MIT = """MIT License

Copyright (c) 2019 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_2 = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
 * SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
 * SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
 * WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
 * OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ENDORSEMENT = """ * 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY"""
GPL_3 = """
# This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
# version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
# warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
"""
APACHE = """
// Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
// the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
// Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
// an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
// specific language governing permissions and limitations under the License.
"""
GOOD_NOT_EVIL = "Software.\n\nThe Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS PROVIDED"


def labels(text):
    return Scanner().scan(text.encode())[1]


@pytest.mark.parametrize(
    "text, found",
    [
        (MIT, {"mit-text"}),
        (MIT.replace("NONINFRINGEMENT", "NON-INFRINGEMENT").replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "SOME AUTHOR"), {"mit-text"}),
        (MIT.replace("Software.\n\nTHE SOFTWARE IS PROVIDED", GOOD_NOT_EVIL), set()),
        (MIT.replace("sublicense, ", ""), set()),
        (MIT[: MIT.index("THE SOFTWARE IS")], set()),
        (BSD_2, {"bsd-2-clause-text"}),
        (BSD_2.replace(" * THIS SOFTWARE IS PROVIDED BY", ENDORSEMENT), {"bsd-3-clause-text"}),
        (GPL_3, {"gpl-3.0-header"}),
        (GPL_3.replace("version 3", "version 2"), {"gpl-2.0-header"}),
        (GPL_3.replace("version 3", "version 1"), set()),
        (APACHE, {"apache-2.0", "apache-2.0-header"}),
        (MIT + BSD_2, {"mit-text", "bsd-2-clause-text"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"cc-by-sa-4.0"}),
        ("Licensed under CC BY 4.0", {"cc-by-4.0"}),
    ],
)
def test_only_complete_wording_is_accepted(text, found):
    assert labels(text) == found


def test_alternatives_stand_inside_optional_regions():
    auto = compile_template("x", "under (the [old] a|the b|{1} c) [or (d|e f)] end")
    accepted = {"under the a end", "under the old a end", "under the b end", "under any c end", "under c or d end", "under the b or e f end"}
    for text in accepted:
        assert list(auto.matches(f"so {text} here".encode().split())) == [1], text
    for text in ("under end", "under the end", "under the a b end", "under the b or end", "under the b d end", "under the b or e end"):
        assert not list(auto.matches(text.encode().split())), text


def test_licenses_are_found_within_very_long_texts_and_repeated_rows(spark):
    rng = random.Random(5)
    # Made-up filler of words that licenses use, so that automata start at many places.
    filler = " ".join(rng.choices("permission redistribution is hereby free software the licensed under".split(), k=50_000))
    rows = [(1, f"{filler} {MIT} {filler}"), (1, f"{filler} {MIT} {filler}"), (2, filler), (3, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.labels, r.score) for r in found) == [(1, "mit,mit-text", 1.0)] * 2 + [(2, "", 0.0), (3, "", 0.0)]
