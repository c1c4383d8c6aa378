"""Standard license notices, as their authors ask for them to be quoted.

``PHRASES`` name a license outright. ``NOTICES`` are texts that a document may quote with small
changes. Creative Commons notices are built from the parts of their names.
"""

PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions"""

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies"""

_APACHE = """you may not use this file except in compliance with the License. You may obtain a copy of
the License at http://www.apache.org/licenses/LICENSE-2.0"""

_GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU
{1} as published by the Free Software Foundation"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain"

_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

NOTICES = (
    ("mit", _PERMISSION),
    ("bsd", _REDISTRIBUTION),
    ("isc", _ISC),
    ("apache", _APACHE),
    ("gpl", _GNU.format("program", "General Public License")),
    ("lgpl", _GNU.format("library", "Lesser General Public License")),
    ("agpl", _GNU.format("program", "Affero General Public License")),
    ("mpl", _MOZILLA),
    ("unlicense", _UNLICENSE),
    *((f"cc-{code}", f"CC {code} {version}") for code in _COMMONS for version in _VERSIONS),
    *((f"cc-{code}", f"Creative Commons {name} {version}") for code, name in _COMMONS.items() for version in _VERSIONS),
)
