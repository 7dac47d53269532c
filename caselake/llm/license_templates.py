"""Default license text and notice templates for license detection.

Words in braces distinguish a license from similar ones and are required for a match.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template that identifies the license ``license_id`` in the given ``family``."""

    license_id: str
    family: str
    text: str


# SPDX identifier, family, and the names used for the license in notices.
_LICENSES = [
    ("MIT", "permissive", ["the {MIT} License"]),
    ("Apache-2.0", "permissive", ["the {Apache} License, Version {2}.0"]),
    ("BSD-2-Clause", "permissive", ["the {BSD 2}-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the {BSD 3}-Clause License"]),
    ("ISC", "permissive", ["the {ISC} License"]),
    (
        "CC-BY-4.0",
        "permissive",
        ["{CC BY 4}.0", "a Creative Commons {Attribution 4}.0"],
    ),
    ("CC0-1.0", "public-domain", ["{CC0} 1.0"]),
    ("MPL-2.0", "copyleft", ["the {Mozilla} Public License, version {2}.0"]),
    ("GPL-2.0", "copyleft", ["the {GNU} General Public License, version {2}"]),
    ("GPL-3.0", "copyleft", ["the {GNU} General Public License, version {3}"]),
    ("LGPL-3.0", "copyleft", ["the GNU {Lesser} General Public License, version {3}"]),
    ("AGPL-3.0", "copyleft", ["the GNU {Affero} General Public License, version {3}"]),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ["{CC BY-SA 4}.0", "a Creative Commons Attribution-{ShareAlike 4}.0"],
    ),
    (
        "CC-BY-NC-4.0",
        "non-commercial",
        ["{CC BY-NC 4}.0", "a Creative Commons Attribution-{NonCommercial 4}.0"],
    ),
    (
        "CC-BY-NC-SA-4.0",
        "non-commercial",
        [
            "{CC BY-NC-SA 4}.0",
            "a Creative Commons Attribution-{NonCommercial-ShareAlike 4}.0",
        ],
    ),
    (
        "CC-BY-NC-ND-4.0",
        "non-commercial",
        [
            "{CC BY-NC-ND 4}.0",
            "a Creative Commons Attribution-{NonCommercial-NoDerivatives 4}.0",
        ],
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        ["{CC BY-ND 4}.0", "a Creative Commons Attribution-{NoDerivatives 4}.0"],
    ),
]

# Official texts and standard headers of the most common licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to {endorse} or promote products derived from this software without
specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# BSD-1-Clause and 0BSD share these long disclaimers but omit one condition, so require it to match.
_BSD_STRICT = _BSD.replace("in binary form must", "in {binary} form must")
_ISC_STRICT = _ISC.replace("copyright notice", "{copyright} notice")

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU %s General Public License as published by the Free Software Foundation, either version
{%d} of the License, or (at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and {unencumbered} software released into the public domain."

TEMPLATES = [
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("ISC", "permissive", _ISC),
    # When a disclaimer follows the grant, the full text is a better match than the grant alone.
    LicenseTemplate("MIT", "permissive", f"{_MIT} {_MIT_DISCLAIMER}"),
    LicenseTemplate("BSD-2-Clause", "permissive", f"{_BSD_STRICT} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_STRICT} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate("ISC", "permissive", f"{_ISC_STRICT} {_ISC_DISCLAIMER}"),
    LicenseTemplate("GPL-2.0", "copyleft", _GPL % ("", 2)),
    LicenseTemplate("GPL-3.0", "copyleft", _GPL % ("", 3)),
    LicenseTemplate("LGPL-3.0", "copyleft", _GPL % ("{Lesser}", 3)),
    LicenseTemplate("AGPL-3.0", "copyleft", _GPL % ("{Affero}", 3)),
    LicenseTemplate("MPL-2.0", "copyleft", _MPL),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-all-rights-reserved", "restricted", "{All rights reserved}"
    ),
    *(
        LicenseTemplate(license_id, family, notice)
        for license_id, family, names in _LICENSES
        for notice in [
            f"SPDX-License-Identifier: {{{license_id}}}",
            *(
                f"{verb} under {name}"
                for name in names
                for verb in ("Licensed", "Released")
            ),
        ]
    ),
]
