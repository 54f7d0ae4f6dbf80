"""Built-in catalogue of common licence texts and licence notices.

Licences are keyed by SPDX identifier. Matching ignores layout, case and punctuation. Long licences
are stored only as digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted
"""
_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_NOTICE_END = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_MPL_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Entries are (licence, full text or standard header, optional titles that may precede it).
_LICENCE_TEXTS = [
    ("MIT", _MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    (
        "ISC",
        _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
        ["ISC License", "The ISC License"],
    ),
    (
        "0BSD",
        _ISC_GRANT + _ISC_DISCLAIMER,
        ["BSD Zero Clause License", "Zero-Clause BSD"],
    ),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER, ["BSD 2-Clause License"]),
    (
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
        ["BSD 3-Clause License"],
    ),
    ("Zlib", _ZLIB, ["zlib License"]),
    ("Apache-2.0", _APACHE_NOTICE, []),
    ("Apache-2.0", _APACHE_NOTICE + _APACHE_NOTICE_END, []),
    ("GPL-2.0-or-later", _GPL_NOTICE.format(kind="General", version=2), []),
    ("GPL-3.0-or-later", _GPL_NOTICE.format(kind="General", version=3), []),
    ("LGPL-3.0-or-later", _GPL_NOTICE.format(kind="Lesser General", version=3), []),
    ("AGPL-3.0-or-later", _GPL_NOTICE.format(kind="Affero General", version=3), []),
    ("MPL-2.0", _MPL_NOTICE, []),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved.", []),
]

# A short notice is one of these prefixes followed by a licence identifier or name.
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
]
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GPLv3"],
    "GPL-3.0-or-later": ["the GNU General Public License, version 3 or later"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
}

# Digests of the canonicalised texts that Debian ships as its common licences. Where a licence is
# listed twice, the second digest excludes the appendix after "END OF TERMS AND CONDITIONS".
PUBLISHED_DIGESTS = {
    "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8": "Apache-2.0",
    "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567": "BSD-3-Clause",
    "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572": "CC0-1.0",
    "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9": "GFDL-1.2-only",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3-only",
    "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8": "GPL-1.0-only",
    "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b": "GPL-1.0-only",
    "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae": "GPL-2.0-only",
    "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017": "GPL-2.0-only",
    "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e": "GPL-3.0-only",
    "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903": "GPL-3.0-only",
    "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4": "LGPL-2.0-only",
    "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674": "LGPL-2.0-only",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1-only",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1-only",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0-only",
    "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c": "MPL-1.1",
    "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723": "MPL-2.0",
}


def iter_licence_variants() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, text)`` for every built-in variant of a licence text or notice."""
    for licence, text, titles in _LICENCE_TEXTS:
        yield from ((licence, f"{title}\n{text}") for title in ["", *titles])
    for licence, names in _LICENCE_NAMES.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield from (
            (licence, " ".join(parts))
            for parts in product(_NOTICE_PREFIXES, [licence, *names])
        )
