"""Wordings of common license notices: short mentions, standard file headers and full texts."""

from __future__ import annotations

from importlib.resources import files

MENTIONS = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "under the terms of {}.")
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "GPL": ["the GNU General Public License", "the GNU GPL"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "the GPLv2", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "the GPLv3", "GPLv3"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "the LGPLv2.1", "LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "the LGPLv3", "LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "the AGPLv3", "AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}
SHARED = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
          "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
          "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _kind, _spelled in SHARED.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", f"a Creative Commons {_spelled} {_version} International License"]


def gnu_headers(family: str, version: str, work: str) -> list[str]:
    """The notice for source files under a GNU license: its first paragraph, and all of it."""
    grant = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {family} "
             f"as published by the Free Software Foundation, either version {version} of the License")
    later = f"{grant}, or (at your option) any later version."
    return [grant, later, f"{later} This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
            "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
            f"GNU {family} for more details. You should have received a copy of the GNU {family} along with this {work}."]


HEADERS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "GPL-2.0": [*gnu_headers("General Public License", "2", "program"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": [*gnu_headers("General Public License", "3", "program"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.0": gnu_headers("Library General Public License", "2", "library"),
    "LGPL-2.1": [*gnu_headers("Lesser General Public License", "2.1", "library"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [*gnu_headers("Lesser General Public License", "3", "library"),
                 "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": [*gnu_headers("Affero General Public License", "3", "program"),
                 "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}


def all_notices() -> dict[str, list[str]]:
    """Every wording by license identifier, the full texts beside this module included."""
    found = {name: [m.format(n) for n in [*names, f"the {name} license"] for m in MENTIONS] for name, names in NAMES.items()}
    for name, texts in HEADERS.items():
        found[name] = found[name] + texts
    for file in sorted((files("tillroll.llm") / "license_texts").iterdir(), key=lambda f: f.name):
        found[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return found
