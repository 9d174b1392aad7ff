"""Default catalogue of license notice and license text templates."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice. Braces mark required key phrases that distinguish it from similar licenses."""

    license: str
    text: str


# Maps SPDX identifiers to the license names used in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU {Affero} General Public License, version {3}"],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"],
    "Artistic-2.0": ["the {Artistic} License {2}.0"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "BSL-1.0": ["the {Boost} Software License, Version 1.0"],
    "CC0-1.0": ["{CC0} 1.0 Universal"],
    "EPL-2.0": ["the {Eclipse} Public License {2}.0"],
    "GFDL-1.2": ["the GNU Free {Documentation} License, Version {1.2}"],
    "GFDL-1.3": ["the GNU Free {Documentation} License, Version {1.3}"],
    "GPL-2.0": ["the {GNU General} Public License, version {2}"],
    "GPL-3.0": ["the {GNU General} Public License, version {3}"],
    "ISC": ["the {ISC} License"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser} General Public License, version {3}"],
    "MIT": ["the {MIT} License"],
    "MPL-1.1": ["the {Mozilla} Public License, version {1.1}"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
}
# Short and long names of the Creative Commons licenses. Each license exists in every version listed below.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Phrases that introduce a license notice. A license name without one is only a mention.
_NOTICE_PREFIXES = (
    "Licensed {under}",
    "Released {under}",
    "Distributed {under}",
    "This work is licensed {under}",
    "under the {terms} of",
    "{Subject} to",
    "{Covered} by",
    "{Governed} by",
    "Content {license}:",
)

# Opening headings of the full texts of the long licenses.
_HEADINGS = {
    "AGPL-3.0": "GNU {AFFERO} GENERAL PUBLIC LICENSE Version {3}, 19 {November 2007}",
    "Apache-2.0": "{Apache} License Version 2.0, {January 2004}",
    "CC0-1.0": "Creative Commons Legal Code {CC0 1.0 Universal}",
    "GFDL-1.2": "GNU Free {Documentation} License Version 1.2, {November 2002}",
    "GFDL-1.3": "GNU Free {Documentation} License Version 1.3, 3 {November 2008}",
    "GPL-1.0": "{GNU GENERAL} PUBLIC LICENSE Version 1, {February 1989}",
    "GPL-2.0": "{GNU GENERAL} PUBLIC LICENSE Version 2, {June 1991}",
    "GPL-3.0": "{GNU GENERAL} PUBLIC LICENSE Version 3, 29 {June 2007}",
    "LGPL-2.0": "GNU {LIBRARY} GENERAL PUBLIC LICENSE Version 2, {June 1991}",
    "LGPL-2.1": "GNU {LESSER} GENERAL PUBLIC LICENSE Version 2.1, {February 1999}",
    "LGPL-3.0": "GNU {LESSER} GENERAL PUBLIC LICENSE Version 3, 29 {June 2007}",
}

# Standard license texts and file headers, as published by the license stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {%(name)s} Public
License as published by the Free Software Foundation, either {version %(version)s} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the %(name)s Public License for
more details.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the {public domain}. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""


def _generate_notice_templates() -> Iterator[Template]:
    """Yield templates for each license's SPDX tag and for every combination of notice prefix and license name."""
    names = dict(_LICENSE_NAMES)
    for (short, long), (version, scope) in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS.items()
    ):
        terms = long if version == "4.0" else long.replace("NoDerivatives", "NoDerivs")
        full_name = f"a Creative Commons {{{terms} {version}}} {scope} License"
        names[f"CC-{short}-{version}"] = [f"{{CC {short} {version}}}", full_name]
    for identifier in names:
        yield Template(identifier, f"SPDX-License-{{Identifier: {identifier}}}")
        for prefix, name in product(_NOTICE_PREFIXES, names[identifier]):
            yield Template(identifier, f"{prefix} {name}")


TEMPLATES = (
    Template("AGPL-3.0", _GNU_HEADER % {"name": "GNU Affero General", "version": "3"}),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("GPL-2.0", _GNU_HEADER % {"name": "GNU General", "version": "2"}),
    Template("GPL-3.0", _GNU_HEADER % {"name": "GNU General", "version": "3"}),
    Template("ISC", _ISC),
    Template(
        "LGPL-2.1", _GNU_HEADER % {"name": "GNU Lesser General", "version": "2.1"}
    ),
    Template("LGPL-3.0", _GNU_HEADER % {"name": "GNU Lesser General", "version": "3"}),
    Template("MIT", _MIT),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template("Unlicense", _UNLICENSE),
    Template("all-rights-reserved", "{All rights reserved}"),
    *map(Template._make, _HEADINGS.items()),
    *_generate_notice_templates(),
)
