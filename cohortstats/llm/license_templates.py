"""License notices and texts in template markup.

``[...]`` encloses wording that may be left out, ``(a|b)`` gives alternatives, and
``{n}`` stands for up to ``n`` words that may be anything, such as a name or a
year.  All other words are mandatory.  Punctuation and case do not count.  The
wording is that which the licenses' authors publish or recommend.
"""

# How authors state in one line which license applies.
NOTICES = [
    ("mit-notice", "[this {3} is] (released|licensed) under the [terms of the] mit license"),
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-2.0", "[this {3} is] licensed under the [terms of the] gnu general public license version 2"),
    ("gpl-3.0", "[this {3} is] licensed under the [terms of the] gnu general public license version 3"),
    ("cc-by-4.0", "[this {3} is] licensed under [a] [the] [creative commons] (cc by|attribution) 4 0 [international] [license]"),
    ("cc-by-sa-4.0", "[this {3} is] licensed under [a] [the] [creative commons] (cc by sa|attribution sharealike) 4 0 [international] [license]"),
    ("cc-by-nc-4.0", "[this {3} is] licensed under [a] [the] [creative commons] (cc by nc|attribution noncommercial) 4 0 [international] [license]"),
]

MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software
and associated documentation files the software to deal in the software without restriction
including without limitation the rights to use copy modify merge publish distribute sublicense
and or sell copies of the software and to permit persons to whom the software is furnished to do
so subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be
included in all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not
limited to the warranties of merchantability fitness for a particular purpose and
(noninfringement|non infringement) in no event shall {12} be liable for any claim damages or other
liability whether in an action of contract tort or otherwise arising from out of or in connection
with the software or the use or other dealings in the software
"""

BSD_CONDITIONS = """
redistribution and use in source and binary forms with or without modification are permitted
provided that the following conditions are met
[1] redistributions of source code must retain the above copyright notice this list of conditions
and the following disclaimer
[2] redistributions in binary form must reproduce the above copyright notice this list of
conditions and the following disclaimer in the documentation and or other materials provided with
the distribution
"""

BSD_ENDORSEMENT = """
[3] neither the name of {12} nor the names of {4} contributors may be used to endorse or promote
products derived from this software without specific prior written permission
"""

BSD_DISCLAIMER = """
this software is provided by {12} as is and any express or implied warranties including but not
limited to the implied warranties of merchantability and fitness for a particular purpose are
disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary or
consequential damages including but not limited to procurement of substitute goods or services loss
of use data or profits or business interruption however caused and on any theory of liability
whether in contract strict liability or tort including negligence or otherwise arising in any way
out of the use of this software even if advised of the possibility of such damage
"""

ISC = """
permission to use copy modify and [or] distribute this software for any purpose with or without fee
is hereby granted provided that the above copyright notice and this permission notice appear in all
copies
the software is provided as is and {12} disclaims all warranties with regard to this software
including all implied warranties of merchantability and fitness in no event shall {12} be liable for
any special direct indirect or consequential damages or any damages whatsoever resulting from loss of
use data or profits whether in an action of contract negligence or other tortious action arising out
of or in connection with the use or performance of this software
"""

APACHE = """
licensed under the apache license version 2 0 the license you may not use this file except in
compliance with the license you may obtain a copy of the license at
(http|https) www apache org licenses license 2 0 [html|txt]
unless required by applicable law or agreed to in writing software distributed under the license is
distributed on an as is basis without warranties or conditions of any kind either express or implied
see the license for the specific language governing permissions and limitations under the license
"""

GPL_GRANT = """
is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either
"""

GPL_DISCLAIMER = """
of the license or at your option any later version
{3} is distributed in the hope that it will be useful but without any warranty without even the implied
warranty of merchantability or fitness for a particular purpose see the gnu general public license for
more details
"""

MPL = """
this source code form is subject to the terms of the mozilla public license v 2 0
if a copy of the mpl was not distributed with this file you can obtain one at (http|https) mozilla org mpl 2 0
"""

# Whole texts, and the notices that stand at the head of source files.
TEXTS = [
    ("mit-text", MIT),
    ("bsd-2-clause-text", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause-text", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    ("isc-text", ISC),
    ("apache-2.0-header", APACHE),
    ("gpl-2.0-header", GPL_GRANT + "version 2" + GPL_DISCLAIMER),
    ("gpl-3.0-header", GPL_GRANT + "version 3" + GPL_DISCLAIMER),
    ("mpl-2.0-header", MPL),
]
