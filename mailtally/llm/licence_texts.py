"""Templates for the names and standard notices of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence label and the reference text that identifies it."""

    label: str
    text: str


# Licence names, matched as exact word sequences anywhere in a document.
NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Creative Commons conditions, keyed by abbreviation.
_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version."""

# Licence notices, fuzzy-matched to tolerate modified or missing text.
NOTICES = (
    *(
        Template(label, _GNU_NOTICE.format(name=name))
        for label, name in _GNU_NAMES.items()
    ),
    Template("lgpl", _GNU_NAMES["lgpl"]),
    Template("agpl", _GNU_NAMES["agpl"]),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    *(Template(f"cc-{variant}", f"CC {variant}") for variant in _CC_VARIANTS[1:]),
    *(
        Template(
            f"cc-{variant}",
            "Creative Commons " + "-".join(map(_CONDITIONS.get, variant.split("-"))),
        )
        for variant in _CC_VARIANTS
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
