"""Text templates for detecting common licenses, keyed by SPDX identifier."""

import re
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice to match against.

    Full texts (``in_full``) are excluded from term weighting, because their common words would outweigh short notices.
    """

    license: str
    text: str
    in_full: bool = False


# The names used for each license in one-line notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-3.0": ["CC BY 3.0", "Creative Commons Attribution 3.0 Unported License"],
    "CC-BY-SA-3.0": [
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 3.0 Unported License",
    ],
    "CC-BY-NC-3.0": [
        "CC BY-NC 3.0",
        "Creative Commons Attribution-NonCommercial 3.0 Unported License",
    ],
    "CC-BY-ND-3.0": [
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivs 3.0 Unported License",
    ],
    "CC-BY-NC-SA-3.0": [
        "CC BY-NC-SA 3.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License",
    ],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
}

_GNU_HEADER = """\
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {kind} Public License as published by
the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {kind} Public License for more details.
You should have received a copy of the GNU {kind} Public License
along with this program."""

_BSD_TEXT = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """\
3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""

# The full texts of the short licenses, and the standard headers of the long ones.
LICENSE_TEXTS = {
    "MIT": """\
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    "Apache-2.0": """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MPL-2.0": """\
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# The published texts of the long licenses. Older versions are included so they are not misclassified as newer ones.
STOCK_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        (resources.files(__package__) / "license_texts").iterdir(),
        key=lambda file: file.name,
    )
}

_NETWORK_CLAUSE = """\
Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the
Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version
supports such interaction) an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source
from a network server at no charge, through some standard or customary
means of facilitating copying of software."""

_NON_COMMERCIAL_CLAUSE = """\
NonCommercial means not primarily intended for or directed towards
commercial advantage or monetary compensation. For purposes of
this Public License, the exchange of the Licensed Material for
other material subject to Copyright and Similar Rights by digital
file-sharing or similar means is NonCommercial provided there is
no payment of monetary compensation in connection with the exchange.
produce, reproduce, and Share Adapted Material for NonCommercial purposes only."""

_NO_DERIVATIVES_CLAUSE = """\
produce and reproduce, but not Share, Adapted Material.
For the avoidance of doubt, You do not have permission under
this Public License to Share Adapted Material."""


def _derive_license_text(
    base_license: str, old_name: str, new_name: str, extra_clause: str
) -> str:
    renamed_text = re.sub(
        r"\s+".join(map(re.escape, old_name.split())),
        new_name,
        STOCK_TEXTS[base_license],
        flags=re.IGNORECASE,
    )
    return f"{renamed_text}\n{extra_clause}"


# Four licenses are nearly identical to a base license, so derive them by replacing the name and appending a clause.
FULL_TEXTS = STOCK_TEXTS | {
    "AGPL-3.0": _derive_license_text(
        "GPL-3.0", "GNU General", "GNU Affero General", _NETWORK_CLAUSE
    ),
    "CC-BY-NC-4.0": _derive_license_text(
        "CC-BY-4.0",
        "Attribution 4.0",
        "Attribution-NonCommercial 4.0",
        _NON_COMMERCIAL_CLAUSE,
    ),
    "CC-BY-ND-4.0": _derive_license_text(
        "CC-BY-4.0",
        "Attribution 4.0",
        "Attribution-NoDerivatives 4.0",
        _NO_DERIVATIVES_CLAUSE,
    ),
    "CC-BY-NC-SA-4.0": _derive_license_text(
        "CC-BY-SA-4.0",
        "ShareAlike 4.0",
        "NonCommercial-ShareAlike 4.0",
        _NON_COMMERCIAL_CLAUSE,
    ),
}

# Marks the absence of a license. The notice often appears alongside a license, so it only applies if none is detected.
NO_GRANT = "LicenseRef-All-Rights-Reserved"

COMMON_LICENSES = (
    *(Template(spdx_id, text) for spdx_id, text in LICENSE_TEXTS.items()),
    *(Template(spdx_id, text, in_full=True) for spdx_id, text in FULL_TEXTS.items()),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in LICENSE_NAMES
    ),
    *(
        Template(spdx_id, f"{prefix} under the {name}.")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for prefix in ("Licensed", "Released", "This work is licensed")
    ),
    Template(NO_GRANT, "All rights reserved."),
)
