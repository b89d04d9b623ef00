"""License notices in made-up documents."""

from quayside.llm.license_scan import NOTICES, best_notice, license_notices


def test_every_template_finds_itself():
    for name, text in NOTICES:
        found = best_notice(text)
        assert found["license"] == name and found["similarity"] == 1 and not found["added"] and not found["missing"]


def test_versions_and_wording_decide():
    assert best_notice("Licensed under the Apache License, Version 1.1.") is None
    assert best_notice("You need a license to drive, and permission to park.") is None
    found = best_notice("Note: this whole work is licensed under the gnu general public license, version 3!")
    assert (found["license"], found["added"], found["missing"]) == ("GPL-3.0", ["whole"], [])


def test_usual_notices_in_other_wordings():
    gnu = ("This file is part of Foo. Foo is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {}General "
           "Public License\n# as published by the Free Software Foundation; either version {} of the License, or any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions\nare met:\n1. Redistributions of source code must retain the above copyright\nnotice, this list of conditions and "
           "the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright\nnotice, this list of conditions "
           "and the following disclaimer in the\ndocumentation and/or other materials provided with the distribution.\n")
    names = "3. Neither the name of Foo Inc. nor the names of its contributors may be used to endorse products derived from this software " \
            "without specific prior written permission."
    for text, license in {
        "Copyright 2019 Foo Inc., all rights are reserved": "LicenseRef-All-Rights-Reserved",
        "Some rights reserved.": None,
        gnu.format("", 2): "GPL-2.0", gnu.format("", 3): "GPL-3.0", gnu.format("Lesser ", 2.1): "LGPL-2.1", gnu.format("Lesser ", 3): "LGPL-3.0",
        gnu.format("Affero ", 3): "AGPL-3.0", gnu.format("", 7): None,
        "Foo is licensed under the GPLv3": "GPL-3.0",
        bsd + "THIS SOFTWARE IS PROVIDED AS IS": "BSD-2-Clause", bsd + names: "BSD-3-Clause",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "this copyright notice and permission notice appear in all copies.": "ISC",
        "Released under the Foo License.": None,
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    }.items():
        assert (best_notice(text) or {"license": None})["license"] == license, text


def test_restricted_variants_are_not_taken_for_free_ones():
    for text, license in {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This book is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "These slides are licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "CC-BY-NC-ND-3.0",
        "This work is licensed under a Creative Commons Attribution - Non-Commercial - Share Alike 4.0 International License.": "CC-BY-NC-SA-4.0",
        "Text licensed under CC-BY 4.0": "CC-BY-4.0",
        "This work is not licensed under the GNU General Public License, version 3.": None,
        "Foo is not licensed under the MIT License.": None,
        "Licensed under the MIT License. Not for children.": "MIT",
    }.items():
        assert (best_notice(text) or {"license": None})["license"] == license, text
    free = (("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),)
    for kind in ("NonCommercial", "ShareAlike", "NonCommercial-NoDerivatives"):
        assert best_notice(f"This work is licensed under a Creative Commons Attribution-{kind} 4.0 International License.", free) is None


def test_notices_in_documents(spark):
    rows = [(1, "Some prose.\nReleased under the MIT License.\nMore prose."), (2, None), (3, ""), (4, "no notice"),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software\n"
                "and associated documentation files (the \"Software\"), to deal in the Software without restriction, including the rights to use"),
            (6, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0."), (None, "Licensed under CC BY 4.0."),
            (7, "x " * 50_000 + "\nLicensed under CC BY 4.0."), (1, "Released under the MIT License.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = sorted((r["doc_id"] or 0, r["start"], r["license"]) for r in license_notices(frame).collect())
    assert got == [(0, 0, "CC-BY-4.0"), (1, 0, "MIT"), (1, 12, "MIT"), (5, 0, "MIT"), (6, 0, "CC-BY-NC-4.0"), (6, 29, "CC-BY-4.0"),
                   (7, 100_001, "CC-BY-4.0")]
    assert license_notices(frame.limit(0)).count() == 0


def test_every_notice_of_a_passage_is_found(spark):
    texts = {
        1: "Copyright 2019 Foo. Released under the MIT License. Licensed under CC BY 4.0.",
        2: "Dual-licensed under the MIT License and the Apache License, Version 2.0, at your option.",
        3: "Copyright 2019 Foo. All rights reserved.\nThis program is free software: you can redistribute it and/or modify\nit under the terms of "
           "the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) "
           "any later version. Texts are licensed under CC BY-SA 4.0.",
    }
    got = {}
    for r in license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).orderBy("doc_id", "start").collect():
        got.setdefault(r["doc_id"], []).append((r["license"], texts[r["doc_id"]][r["start"] :][:8]))
    assert got == {1: [("MIT", "Released"), ("CC-BY-4.0", "Licensed")], 2: [("MIT", "Dual-lic"), ("Apache-2.0", "and the ")],
                   3: [("LicenseRef-All-Rights-Reserved", "All righ"), ("GPL-3.0", "This pro"), ("CC-BY-SA-4.0", "Texts ar")]}
