"""Templates for licence scanning: common licence names and the standard notices published by their authors."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies the licence ``label``. An ``exact`` template requires a full, contiguous match."""

    label: str
    text: str
    exact: bool = False


BASE_NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Other names and SPDX tags, by label.
_NAMES = {
    "agpl": ("Affero General Public License", "SPDX-License-Identifier: AGPL"),
    "apache": ("SPDX-License-Identifier: Apache",),
    "bsd": ("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": (
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 3.0",
        "Creative Commons Attribution 4.0",
    ),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "epl": ("Eclipse Public License", "SPDX-License-Identifier: EPL"),
    "gpl": ("SPDX-License-Identifier: GPL",),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "lgpl": ("Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": ("SPDX-License-Identifier: MIT",),
    "mpl": ("Mozilla Public License", "SPDX-License-Identifier: MPL"),
    "rights-reserved": ("All rights reserved",),
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
    Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program
    is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""

# Licence grants and file headers, excluding the disclaimers that many licences share.
_NOTICES = {
    "agpl": _GNU_NOTICE.format("Affero General Public License"),
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "gpl": _GNU_NOTICE.format("General Public License"),
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl": _GNU_NOTICE.format("Lesser General Public License"),
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    "zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        must not be misrepresented; you must not claim that you wrote the original software.""",
}

TEMPLATES = (
    *BASE_NAMES,
    *(
        Template(label, name, exact=True)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(Template(label, notice) for label, notice in _NOTICES.items()),
)
