"""Built-in catalogue for `scan_licenses`. Extend it by unioning another table of ids and texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Full texts of short licences and standard headers of long ones, keyed by SPDX id.
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission.",
)
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

{conditions}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""


def _build_bsd_text(n_clauses: int) -> str:
    numbered = [
        f"{n}. {clause}" for n, clause in enumerate(_BSD_CONDITIONS[:n_clauses], 1)
    ]
    return _BSD.format(conditions="\n\n".join(numbered))


TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": _build_bsd_text(2),
    "BSD-3-Clause": _build_bsd_text(3),
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version.""",
    "ISC": _ISC.format(
        condition=", provided that the above copyright notice and this permission notice appear in "
        "all copies"
    ),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}

# Licence names used in titles and one-line notices, keyed by SPDX id.
_NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPL v3",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3"),
    "GPL-3.0-or-later": (
        "GNU General Public License, version 3 or later",
        "GPL v3 or later",
    ),
    "ISC": ("ISC License",),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPL v3",
    ),
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
}
# A notice combines one option from each tuple, followed by a licence name or id.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)
_ALL_RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")


def _build_catalogue_df(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    ids, texts = (F.lit(list(column)) for column in zip(*pairs))
    rows = F.arrays_zip(ids.alias("license_id"), texts.alias("text"))
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return `license_id` and `text` for common licences: untitled, titled and one-line notices."""
    titled = [
        (spdx_id, f"{name}\n\n{text}")
        for spdx_id, text in TEXTS.items()
        for name in _NAMES[spdx_id]
    ]
    notices = _build_catalogue_df(
        spark,
        [(spdx_id, name) for spdx_id in _NAMES for name in (spdx_id, *_NAMES[spdx_id])],
    )
    for choices in reversed(_NOTICE_PARTS):
        notices = notices.withColumn("part", F.explode(F.lit(list(choices))))
        notices = notices.select(
            "license_id", F.concat_ws(" ", "part", "text").alias("text")
        )
    return _build_catalogue_df(
        spark, [*TEXTS.items(), *titled, _ALL_RIGHTS_RESERVED]
    ).union(notices)
