"""Templates for common licences: names, standard headers and opening terms, by SPDX id."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A passage that identifies a licence. ``grants`` is false if it only reserves rights."""

    license: str
    text: str
    grants: bool = True


_MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES"""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_TERMS = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software"""

_GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License"""

# GNU licences as (SPDX id, name, version as written in the licence text).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licence codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "the MIT License"),
    LicenseTemplate("MIT", _MIT_TERMS),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", "BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS.format(third="")),
    LicenseTemplate("BSD-3-Clause", "BSD 3-Clause License"),
    LicenseTemplate("BSD-3-Clause", _BSD_TERMS.format(third=_BSD_THIRD_CLAUSE)),
    LicenseTemplate("ISC", "the ISC License"),
    LicenseTemplate("ISC", _ISC_TERMS),
    LicenseTemplate("MPL-2.0", "Mozilla Public License Version 2.0"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", _UNLICENSE_TERMS),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    *(
        LicenseTemplate(spdx_id, wording.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for wording in ("{name}, version {version}", _GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", wording)
        for code, name in _CREATIVE_COMMONS.items()
        for wording in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict.fromkeys(template.license for template in _TEXT_TEMPLATES)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", grants=False
    ),
)
