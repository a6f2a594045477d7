"""Notice templates for well-known licenses, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


# Grant clauses and standard headers from the official license texts.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

# GNU license names and versions, followed by Creative Commons license elements and versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def build_standard_templates() -> list[LicenseTemplate]:
    templates = [
        LicenseTemplate("MIT", _MIT_GRANT),
        LicenseTemplate("ISC", _ISC_GRANT),
        LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
        LicenseTemplate("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
        LicenseTemplate(
            "Unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    aliases_by_license = {
        "MIT": ["MIT License"],
        "ISC": ["ISC License"],
        "BSD-2-Clause": ["BSD 2-Clause License"],
        "BSD-3-Clause": ["BSD 3-Clause License"],
        "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"],
        "MPL-2.0": ["Mozilla Public License 2.0"],
        "CC0-1.0": ["CC0"],
    }
    for abbrev, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            templates.append(
                LicenseTemplate(
                    f"{abbrev}-{version}",
                    _GNU_HEADER.format(name=name, version=version),
                )
            )
            aliases_by_license[f"{abbrev}-{version}"] = [
                f"{name} {version}",
                f"{abbrev} {version}",
            ]
    for abbrev in _CC_LICENSES:
        name = " ".join(_CC_ELEMENTS[element] for element in abbrev.split("-"))
        for version in _CC_VERSIONS:
            aliases_by_license[f"CC-{abbrev}-{version}"] = [
                f"CC {abbrev} {version}",
                f"Creative Commons {name} {version}",
            ]
    for license_id, aliases in aliases_by_license.items():
        templates.append(
            LicenseTemplate(license_id, f"SPDX-License-Identifier: {license_id}")
        )
        templates.extend(
            LicenseTemplate(license_id, f"under {alias}") for alias in aliases
        )
    return templates
