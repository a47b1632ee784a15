"""Phrases and notices by which common licenses are recognised."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text to look for; ``similarity`` is the least share of its words that a place must hold in order."""

    name: str
    label: str
    text: str
    similarity: float = 0.8


# Short phrases that name a license; every word has to be there.
PHRASES = [
    Template("mit phrase", "mit", "under the mit license", 1.0),
    Template("apache phrase", "apache-2", "apache license version 2", 1.0),
    Template("cc by-nc phrase", "cc-by-nc", "cc by nc", 1.0),
]

# Notices that licenses ask to be kept in files.
NOTICES = [
    Template(
        "mit notice", "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache notice", "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "bsd notice", "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "isc notice", "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "gpl notice", "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl notice", "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "mpl notice", "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense notice", "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc by-sa notice", "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike",
        1.0,
    ),
    Template(
        "cc by-nc notice", "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial",
        1.0,
    ),
]
