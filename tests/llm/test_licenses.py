"""Licences of texts as they are found in source files."""

from __future__ import annotations

import pytest

from deliverlens.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
Software and associated documentation files (the "Software"), to deal in the
Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Copyright (c) 2020, A. Nobody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at the given address.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""


@pytest.mark.parametrize("mark", ["", "# ", "// ", " * ", "-- "])
@pytest.mark.parametrize("text, expected", [
    (MIT, ["MIT"]), (BSD, ["BSD-3-Clause"]), (GPL, ["GPL-2.0-or-later"]), (MPL, ["MPL-2.0"]), (ISC, ["ISC"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0\nint main;",
     ["GPL-2.0-only", "Apache-2.0"]),
    ("Copyright 2020 A. Nobody. All rights reserved.", ["Proprietary"]),
    ("A heading\nReleased under the MIT License\nMore text", ["MIT"]),
    ("It needs a licence.", []),
])
def test_licence_texts_in_comments(text, expected, mark):
    commented = "\n".join(mark + line for line in text.splitlines())
    known = licenses._compile(licenses.SENTENCES)
    assert licenses.match_rules(licenses.find_sentences(commented, known), licenses.RULES)[0] == expected
