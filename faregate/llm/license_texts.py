"""Wordings of common licence notices, by SPDX identifier; ``/`` and a number tell several wordings apart.

Words in square brackets tell a licence from its variants: a notice must hold
them as they stand, with nothing in between.
"""

LICENSES = {
    "Apache-2.0/1": "Licensed under the [Apache License, Version 2.0].",
    "Apache-2.0/2": """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MIT/1": "Released under the [MIT License].",
    "MIT/2": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and [this permission notice shall be included] in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "GPL-3.0/1": "This work is licensed under the [GNU General Public License, version 3].",
    "GPL-3.0/2": """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU
General Public License] as published by the Free Software Foundation, either [version 3 of the License], or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this [permission notice appear in all copies].""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0].",
    "CC-BY-4.0": "This work is licensed under a [Creative Commons Attribution 4.0] International License.",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the [GNU
General Public License] as published by the Free Software Foundation; either [version 2 of the License], or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the [GNU
Lesser General Public License] as published by the Free Software Foundation; either [version 2.1 of the License], or (at
your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General
Public License for more details.""",
    "LGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU
Lesser General Public License] as published by the Free Software Foundation, either [version 3 of the License], or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General
Public License for more details.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the [GNU
Affero General Public License] as published by the Free Software Foundation, either [version 3 of the License], or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General
Public License for more details.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. Neither the name of the copyright holder nor the names of its contributors [may be used to endorse or
promote products] derived from this software without specific prior written permission.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
[hereby granted. THE SOFTWARE] IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software.""",
}

_GNU = {"GPL": ("General", (1, 2, 3)), "LGPL": ("Lesser General", (2.1, 3)), "AGPL": ("Affero General", (3,))}
_CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}

#: Names under which short notices cite a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache License 1.1"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "0BSD": ["Zero-Clause BSD License", "0BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "EUPL-1.2"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0"],
    **{f"{short}-{v}": [f"{name} Public License{form}{v}" for form in (", version ", " ", " v", ", v. ")] + [f"{short} {v}"]
       for short, name, versions in (("MPL", "Mozilla", ("1.1", "2.0")), ("EPL", "Eclipse", ("1.0", "2.0"))) for v in versions},
    **{f"{short}-{float(v)}": [f"{name}{form}{v}" for name in (f"GNU {kind} Public License", f"GNU {short}", short)
                               for form in (", version ", " ", " v")] + [f"GNU {short}v{v}", f"{short}v{v}"]
       for short, (kind, versions) in _GNU.items() for v in versions},
    **{f"CC-{parts}-{v}": [f"CC {parts} {v}", f"Creative Commons {name} {v}", f"Creative Commons {name} {v} {port} License"]
       for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
       for name in ["-".join(_CREATIVE_COMMONS[part] for part in parts.split("-"))]
       for v, port in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))},
}


def _notices(names: list[str]) -> list[str]:
    """One notice finds a name after other verbs as well, unless the name is a single word."""
    return [f"{verb} under the [{name}]." for name in names
            for verb in (("Licensed",) if " " in name or "-" in name else ("Licensed", "Released", "Distributed", "Published", "Available"))]


#: Short notices that cite a licence by name, numbered after the wordings above.
NOTICES = {f"{licence}/{number}": notice for licence, names in NAMES.items() for number, notice in enumerate(_notices(names), 3)}
