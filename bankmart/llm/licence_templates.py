"""Whole texts, file headers and notices of common licences, by SPDX identifier.

Words in braces tell a licence from its siblings. A whole text that leaves open whether later
versions may be used counts as the version only.
"""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

TEXTS = Path(__file__).with_name("licence_texts")

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_PORTS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU = [("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
        ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
_NAMED = {
    "Apache-1.0": "Apache License, Version 1.0", "Apache-1.1": "Apache License, Version 1.1", "Apache-2.0": "Apache License, Version 2.0",
    "MPL-1.0": "Mozilla Public License, version 1.0", "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0", "EPL-1.0": "Eclipse Public License, version 1.0",
    "EPL-2.0": "Eclipse Public License, version 2.0", "BSL-1.0": "Boost Software License, Version 1.0",
    "OFL-1.1": "SIL Open Font License, Version 1.1", "Artistic-2.0": "Artistic License 2.0", "MIT": "MIT License", "ISC": "ISC License",
    "Zlib": "zlib License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
    "GFDL-1.1-only": "GNU Free Documentation License, Version 1.1", "GFDL-1.2-only": "GNU Free Documentation License, Version 1.2",
    "GFDL-1.3-only": "GNU Free Documentation License, Version 1.3"}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_HEADERS = {
    "Apache-2.0": [
        "Licensed under the Apache License, {Version 2.0} (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, {v. 2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License {Version 1.1} (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"],
    "BSL-1.0": ["Distributed under the Boost Software License, {Version 1.0}. (See accompanying file LICENSE_1_0.txt or copy at "
                "http://www.boost.org/LICENSE_1_0.txt)"],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this "
        "{permission notice shall be included} in all copies or substantial portions of the Software."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this {permission notice appear} "
        "in all copies."],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [f"{_BSD} 3. {{Neither the name}} of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."],
}


def _gnu(kind: str, name: str, version: str) -> dict[str, list[str]]:
    """Notices and file headers of one version, alone and with all later ones."""
    title, full = f"GNU {name} Public License", version if "." in version else f"{version}.0"
    only, later = f"{kind}-{full}-only", f"{kind}-{full}-or-later"
    header = "This {} is free software{} you can redistribute it and/or modify it under the terms of the {{{}}} as published by the Free Software Foundation{}"
    warranty = (" This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more details.")
    found: dict[str, list[str]] = {only: [], later: []}
    for work in ("program", "library"):
        for licence, terms in ((only, f"; {{version {version}}} of the License."),
                               (later, f"; either {{version {version}}} of the License, or (at your option) {{any later version}}.")):
            text = header.format(work, ";", title, terms)
            found[licence] += [text, text + warranty.format(work)]
    for written in dict.fromkeys((f"version {version}", f"version {full}", f"v{version}", f"v{full}")):
        found[only].append(f"This work is licensed under the {{{title}, {written}}}.")
        found[later] += [f"This work is licensed under the {{{title}, {written} or later}}.",
                         f"This work is licensed under the {{{title}, {written} or any later version}}."]
    for written in dict.fromkeys((version, full)):
        found[only].append(f"SPDX-License-{{Identifier: {kind}-{written}}}")
    return found


def templates() -> dict[str, list[str]]:
    """All templates by SPDX identifier."""
    found: dict[str, list[str]] = defaultdict(list)
    for path in sorted(TEXTS.glob("*.txt")):
        found[path.stem].append(path.read_text(encoding="utf-8"))
    for licence, name in _NAMED.items():
        found[licence] += [f"Licensed under the {{{name}}}.", f"Released under the {{{name}}}.", f"This work is licensed under the {{{name}}}."]
    for licence, headers in _HEADERS.items():
        found[licence] += headers
    for version, port in _PORTS.items():
        for short, name in _CREATIVE_COMMONS.items():
            found[f"CC-{short}-{version}"] += [
                f"Licensed under {{CC {short} {version}}}.", f"This work is licensed under {{CC {short} {version}}}.",
                f"This work is licensed under a {{Creative Commons {name} {version}}} {port} License."]
    for kind in _GNU:
        for licence, notices in _gnu(*kind).items():
            found[licence] += notices
    for licence in found:
        found[licence].append(f"SPDX-License-{{Identifier: {licence}}}")
    return dict(found)
