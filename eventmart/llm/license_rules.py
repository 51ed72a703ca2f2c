r"""Signatures of licenses, in the order of their priority.

Each line is ``label | strength | keyword | signature``.  A signature is a
regular expression over a text's words, in lower case and with one space between
them; marks between words are gone, so ``v2.0`` reads ``v2 0``.  It has to match
whole words.  Texts without its keyword are not searched for it.  ``strength``
tells how surely a match names the license of the text: 9 for a license's own
words or a grant, 7 for a full name with its version, 5 for a name, 3 for a
phrase that other texts may have.

Earlier rules win: a match that lies within the match of an earlier rule goes.
Plain phrases come before all rules, so each place of one is reported.
"""

PHRASES = """
mit | 9 | mit | under the mit license
apache-2 | 7 | apache | apache license version 2
cc-by-nc | 7 | cc | cc by nc
"""

RULES = r"""
agpl-3-or-later | 9 | affero | gnu affero general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
agpl-3 | 9 | affero | under the( terms of the)? gnu affero general public license( as published by the free software foundation)? version 3( 0)?( only)?
agpl-3 | 7 | affero | (gnu )?affero general public license( version)? v?3( 0)?
agpl-3 | 9 | affero | gnu affero general public license version 3 19 november 2007
agpl-3-or-later | 7 | agpl | agpl( v)? ?3( 0)? or later
agpl-3 | 7 | agpl | (gnu )?agpl ?v? ?3( 0)?( only)?
agpl-1 | 7 | affero | affero general public license( version)? v?1( 0)?
agpl | 5 | affero | (gnu )?affero general public license
agpl | 5 | agpl | (gnu )?agpl licen[sc]ed?

lgpl-2-1-or-later | 9 | lesser | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or (at your option )?any later version
lgpl-3-or-later | 9 | lesser | gnu lesser general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
lgpl-2-or-later | 9 | library | gnu library general public license as published by the free software foundation either version 2 of the license or (at your option )?any later version
lgpl-2-1 | 9 | lesser | under the( terms of the)? gnu lesser general public license version 2 1( only)?
lgpl-3 | 9 | lesser | under the( terms of the)? gnu lesser general public license version 3( 0)?( only)?
lgpl-2-1 | 7 | lesser | (gnu )?lesser general public license( version)? v?2 1
lgpl-3 | 7 | lesser | (gnu )?lesser general public license( version)? v?3( 0)?
lgpl-2 | 7 | library | (gnu )?library general public license( version)? v?2( 0)?
lgpl-2-1-or-later | 7 | lgpl | lgpl ?v? ?2 1 or later
lgpl-3-or-later | 7 | lgpl | lgpl ?v? ?3( 0)? or later
lgpl-2-1 | 7 | lgpl | (gnu )?lgpl ?v? ?2 1( only)?
lgpl-3 | 7 | lgpl | (gnu )?lgpl ?v? ?3( 0)?( only)?
lgpl-2-1 | 7 | lgplv2 | lgplv2 1
lgpl-3 | 7 | lgplv3 | lgplv3( 0)?
lgpl | 5 | lesser | (gnu )?lesser general public license
lgpl | 5 | library | gnu library general public license
lgpl | 5 | lgpl | (gnu )?lgpl licen[sc]ed?

gpl-2-or-later | 9 | gnu | gnu general public license as published by the free software foundation either version 2 of the license or (at your option )?any later version
gpl-3-or-later | 9 | gnu | gnu general public license as published by the free software foundation either version 3 of the license or (at your option )?any later version
gpl-2 | 9 | gnu | under the( terms of the)? gnu general public license( as published by the free software foundation)? version 2( 0)?( only)?
gpl-3 | 9 | gnu | under the( terms of the)? gnu general public license( as published by the free software foundation)? version 3( 0)?( only)?
gpl-2 | 9 | gnu | gnu general public license version 2 june 1991
gpl-3 | 9 | gnu | gnu general public license version 3 29 june 2007
gpl-1 | 7 | gnu | gnu general public license( version)? v?1( 0)?
gpl-2 | 7 | gnu | gnu general public license( version)? v?2( 0)?
gpl-3 | 7 | gnu | gnu general public license( version)? v?3( 0)?
gpl-2-or-later | 7 | gpl | gpl ?v? ?2( 0)? or later
gpl-3-or-later | 7 | gpl | gpl ?v? ?3( 0)? or later
gpl-2 | 7 | gpl | (gnu )?gpl( version)? ?v? ?2( 0)?( only)?
gpl-3 | 7 | gpl | (gnu )?gpl( version)? ?v? ?3( 0)?( only)?
gpl-2 | 7 | gplv2 | (gnu )?gplv2
gpl-3 | 7 | gplv3 | (gnu )?gplv3
gpl-with-classpath | 9 | independent | as a special exception the copyright holders of this library give you permission to link this library with independent modules
gpl-with-classpath | 7 | classpath | (with the )?classpath exception
gpl | 5 | gnu | gnu general public license
gpl | 5 | gpl | (under the|gnu|the) gpl( license)?
gfdl-1-3 | 9 | documentation | under the terms of the gnu free documentation license version 1 3( or any later version published by the free software foundation)?
gfdl-1-2 | 9 | documentation | under the terms of the gnu free documentation license version 1 2( or any later version published by the free software foundation)?
gfdl-1-1 | 9 | documentation | under the terms of the gnu free documentation license version 1 1( or any later version published by the free software foundation)?
gfdl-1-3 | 7 | gfdl | gfdl ?v? ?1 3
gfdl-1-2 | 7 | gfdl | gfdl ?v? ?1 2
gfdl | 5 | documentation | gnu free documentation license
gfdl | 5 | gfdl | gfdl

apache-2 | 9 | apache | licensed under the apache license version 2 0
apache-2 | 9 | apache | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2 | 9 | apache | apache license version 2 0 january 2004
apache-2 | 7 | apache | apache( software)?( license)?( version)? v?2( 0)?( licen[sc]ed?)?
apache-2 | 7 | asl | asl ?v? ?2 0
apache-1-1 | 9 | apache | the apache software license version 1 1
apache-1-1 | 7 | apache | apache( software)? license( version)? v?1 1
apache-1 | 7 | apache | apache( software)? license( version)? v?1( 0)?
apache | 5 | apache | apache( software| public)? licen[sc]ed?
apache | 3 | apache | licensed under apache

mit | 9 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit | 9 | noninfringement | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit | 9 | mit | (released|distributed|licensed|available|published) under( the)?( terms of the)? mit( license)?
mit-0 | 7 | mit | mit no attribution( license)?
mit-0 | 7 | mit | mit 0 license
x11 | 7 | x11 | (the )?(mit )?x11 license
expat | 7 | expat | (the )?expat license
mit | 5 | mit | mit licen[sc]ed?
mit | 5 | mit | license mit
isc | 9 | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 9 | isc | under the( terms of the)? isc license
isc | 5 | isc | isc license
0bsd | 7 | bsd | (zero clause|0 clause|0) bsd( license)?
0bsd | 7 | 0bsd | 0bsd( license)?
bsd-4-clause | 9 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3-clause | 9 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | 9 | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | 9 | contributors | this software is provided by the copyright holders and contributors as is and any express or implied warranties
bsd-4-clause | 7 | bsd | ((4|four) clause|original|old) bsd( license)?
bsd-3-clause | 7 | bsd | ((3|three) clause|new|revised|modified) bsd( license)?
bsd-2-clause | 7 | bsd | ((2|two) clause|simplified|freebsd) bsd( license)?
bsd-4-clause | 7 | bsd | bsd (4|four) clause( license)?
bsd-3-clause | 7 | bsd | bsd (3|three) clause( license)?
bsd-2-clause | 7 | bsd | bsd (2|two) clause( license)?
bsd | 9 | bsd | (released|distributed|licensed|available|published) under( the)?( terms of the)? bsd( style)?( license)?
bsd | 5 | bsd | bsd( style| type)? licen[sc]ed?

mpl-2 | 9 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1-1 | 9 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-2 | 7 | mozilla | mozilla public license( version)? ?v? ?2( 0)?
mpl-1-1 | 7 | mozilla | mozilla public license( version)? ?v? ?1 1
mpl-1 | 7 | mozilla | mozilla public license( version)? ?v? ?1 0
mpl-2 | 7 | mpl | mpl ?v? ?2 0
mpl-1-1 | 7 | mpl | mpl ?v? ?1 1
mpl | 5 | mozilla | mozilla public license
npl-1-1 | 7 | netscape | netscape public license( version)? ?v? ?1 1
npl | 5 | netscape | netscape public license
epl-2 | 9 | eclipse | made available under the terms of the eclipse public license( v)? 2 0
epl-1 | 9 | eclipse | made available under the terms of the eclipse public license( v)? 1 0
epl-2 | 7 | eclipse | eclipse public license( version)? ?v? ?2( 0)?
epl-1 | 7 | eclipse | eclipse public license( version)? ?v? ?1( 0)?
edl-1 | 7 | eclipse | eclipse distribution license( version)? ?v? ?1 0
epl | 5 | eclipse | eclipse public license
epl-2 | 7 | epl | epl ?v? ?2 0
epl-1 | 7 | epl | epl ?v? ?1 0
cpl-1 | 7 | common | common public license( version)? ?v? ?1 0
cpl | 5 | common | common public license
ipl-1 | 7 | ibm | ibm public license( version)? ?v? ?1 0
cddl-1-1 | 7 | cddl | cddl ?v? ?1 1
cddl-1 | 7 | cddl | cddl ?v? ?1 0
cddl-1-1 | 7 | distribution | common development and distribution license( cddl)?( version)? ?v? ?1 1
cddl-1 | 7 | distribution | common development and distribution license( cddl)?( version)? ?v? ?1 0
cddl | 5 | distribution | common development and distribution license
cpal-1 | 7 | attribution | common public attribution license( version)? ?v? ?1 0
cpal | 5 | attribution | common public attribution license
eupl-1-2 | 7 | eupl | eupl ?v? ?1 2
eupl-1-1 | 7 | eupl | eupl ?v? ?1 1
eupl-1-2 | 7 | european | european union public licen[sc]e( version)? ?v? ?1 2
eupl-1-1 | 7 | european | european union public licen[sc]e( version)? ?v? ?1 1
eupl | 5 | european | european union public licen[sc]e
osl-3 | 7 | open | open software license( version)? ?v? ?3 0
osl | 5 | open | open software license
afl-3 | 7 | academic | academic free license( version)? ?v? ?3 0
afl-2-1 | 7 | academic | academic free license( version)? ?v? ?2 1
afl | 5 | academic | academic free license
ecl-2 | 7 | educational | educational community license( version)? ?v? ?2 0
ms-pl | 7 | microsoft | microsoft public license( ms pl)?
ms-rl | 7 | microsoft | microsoft reciprocal license( ms rl)?
apsl-2 | 7 | apple | apple public source license( version)? ?v? ?2 0
apsl | 5 | apple | apple public source license
qpl-1 | 7 | q | (the )?q public license( version)? ?v? ?1 0
qpl | 5 | q | q public license
artistic-2 | 7 | artistic | artistic license( version)? ?v? ?2( 0)?
artistic-1 | 7 | artistic | artistic license( version)? ?v? ?1( 0)?
artistic | 5 | artistic | (the )?artistic license
perl | 9 | perl | under the same terms as perl( itself)?
psf-2 | 7 | python | python software foundation license( version)? ?v? ?2
psf | 5 | python | python software foundation license
python-2 | 5 | python | python license( version)? ?v? ?2( 0)?
ruby | 7 | ruby | under the( same)? terms (of|as) ruby
ruby | 5 | ruby | ruby license
php-3-01 | 7 | php | php license( version)? ?v? ?3 0?1
php | 5 | php | php license
zend-2 | 5 | zend | zend( engine)? license
zlib | 9 | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib | 7 | zlib | zlib( libpng)? license
libpng | 7 | libpng | libpng license
ijg | 9 | jpeg | this software is based in part on the work of the independent jpeg group
freetype | 7 | freetype | freetype( project)? license
openssl | 9 | openssl | this product includes software developed by the openssl project
openssl | 7 | openssl | openssl license
curl | 5 | curl | curl license
ncsa | 7 | ncsa | university of illinois ncsa open source license
ncsa | 5 | ncsa | ncsa( open source)? license
boost-1 | 9 | boost | distributed under the boost software license version 1 0
boost-1 | 7 | boost | boost software license( version)?( 1 0)?
unlicense | 9 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 7 | unlicense | (the )?unlicense
wtfpl | 7 | wtfpl | wtfpl( version 2)?
beerware | 7 | beer | (the )?beer ?ware license
postgresql | 7 | postgresql | postgresql licen[sc]e
sqlite-blessing | 9 | blessing | the author disclaims copyright to this source code in place of a legal notice here is a blessing
unicode | 7 | unicode | unicode( inc)? license agreement
w3c | 7 | w3c | w3c software( notice and)?( document)? license
icu | 7 | icu | icu license
vim | 5 | vim | vim license
tcl | 5 | tcl | tcl tk license
ofl-1-1 | 9 | font | licensed under the sil open font license version 1 1
ofl-1-1 | 7 | font | (sil )?open font license( version)? ?v? ?1 1
ofl | 5 | font | (sil )?open font license
blueoak-1 | 7 | oak | blue oak model license( version)?( 1 0 0)?
mulan-2 | 7 | mulan | mulan (psl|permissive software license)( v2| version 2)?
upl-1 | 7 | universal | universal permissive license( version)?( v)?( 1 0)?
cecill-2-1 | 7 | cecill | cecill( license)?( version)? ?v? ?2 1
cecill-b | 7 | cecill | cecill b( license)?
cecill-c | 7 | cecill | cecill c( license)?
cecill | 5 | cecill | cecill( free software)? license

cc0-1 | 9 | waived | to the extent possible under law .{0,80} has waived all copyright and related or neighboring rights
cc0-1 | 7 | cc0 | cc0( 1 0)?( universal)?( public domain dedication)?
cc-pdm | 7 | mark | public domain mark( 1 0)?
cc-by-nc-nd-4 | 7 | cc | cc by nc nd( v)? 4 0
cc-by-nc-nd-3 | 7 | cc | cc by nc nd( v)? 3 0
cc-by-nc-nd | 5 | cc | cc by nc nd
cc-by-nc-sa-4 | 7 | cc | cc by nc sa( v)? 4 0
cc-by-nc-sa-3 | 7 | cc | cc by nc sa( v)? 3 0
cc-by-nc-sa-2-5 | 7 | cc | cc by nc sa( v)? 2 5
cc-by-nc-sa | 5 | cc | cc by nc sa
cc-by-nc-4 | 9 | cc | licensed under( a)? cc by nc( v)? 4 0
cc-by-nc-4 | 7 | cc | cc by nc( v)? 4 0
cc-by-nc-3 | 7 | cc | cc by nc( v)? 3 0
cc-by-nc-2-5 | 7 | cc | cc by nc( v)? 2 5
cc-by-nd-4 | 7 | cc | cc by nd( v)? 4 0
cc-by-nd-3 | 7 | cc | cc by nd( v)? 3 0
cc-by-nd | 5 | cc | cc by nd
cc-by-sa-4 | 7 | cc | cc by sa( v)? 4 0
cc-by-sa-3 | 7 | cc | cc by sa( v)? 3 0
cc-by-sa-2-5 | 7 | cc | cc by sa( v)? 2 5
cc-by-sa | 5 | cc | cc by sa
cc-by-4 | 7 | cc | cc by( v)? 4 0
cc-by-3 | 7 | cc | cc by( v)? 3 0
cc-by-2-5 | 7 | cc | cc by( v)? 2 5
cc-by | 5 | cc | (under|license|licensed) cc by
cc-by-nc-nd-4 | 7 | creative | creative commons attribution non ?commercial no ?deriv(ative)?s( works)? 4 0( international)?
cc-by-nc-nd | 7 | creative | creative commons attribution non ?commercial no ?deriv(ative)?s( works)?( 3 0| 2 5)?
cc-by-nc-sa-4 | 7 | creative | creative commons attribution non ?commercial share ?alike 4 0( international)?
cc-by-nc-sa | 7 | creative | creative commons attribution non ?commercial share ?alike( 3 0| 2 5)?
cc-by-nc-4 | 7 | creative | creative commons attribution non ?commercial 4 0( international)?
cc-by-nc | 7 | creative | creative commons attribution non ?commercial( 3 0| 2 5)?
cc-by-nd-4 | 7 | creative | creative commons attribution no ?deriv(ative)?s( works)? 4 0( international)?
cc-by-nd | 7 | creative | creative commons attribution no ?deriv(ative)?s( works)?( 3 0| 2 5)?
cc-by-sa-4 | 7 | creative | creative commons attribution share ?alike 4 0( international)?
cc-by-sa | 7 | creative | creative commons attribution share ?alike( 3 0| 2 5)?
cc-by-4 | 7 | creative | creative commons attribution 4 0( international)?
cc-by | 7 | creative | creative commons attribution( 3 0| 2 5)?
cc-by-nc-nd | 7 | creativecommons | creativecommons org licenses by nc nd( \d \d)?
cc-by-nc-sa | 7 | creativecommons | creativecommons org licenses by nc sa( \d \d)?
cc-by-nc | 7 | creativecommons | creativecommons org licenses by nc( \d \d)?
cc-by-nd | 7 | creativecommons | creativecommons org licenses by nd( \d \d)?
cc-by-sa | 7 | creativecommons | creativecommons org licenses by sa( \d \d)?
cc-by | 7 | creativecommons | creativecommons org licenses by( \d \d)?
cc0-1 | 7 | creativecommons | creativecommons org publicdomain zero( 1 0)?
creative-commons | 3 | creative | creative commons( licen[sc]ed?)?
odbl-1 | 7 | odbl | odbl( v)?( 1 0)?
odbl-1 | 7 | database | open (data commons )?database license( v)?( 1 0)?
odc-by-1 | 7 | commons | open data commons attribution license( v)?( 1 0)?
pddl-1 | 7 | commons | open data commons public domain dedication and license
ogl-uk-3 | 9 | government | contains public sector information licensed under the open government licence v3 0
ogl-uk | 7 | government | open government licen[sc]e( v(ersion )?\d 0)?
etalab-2 | 7 | ouverte | licence ouverte( open licence)?( v(ersion )?2 0)?

openrail-m | 7 | rail | (bigscience |creativeml )?open rail m( license)?
openrail | 7 | openrail | (bigscience |creativeml )?openrail( m)?( license)?
elastic-2 | 7 | elastic | elastic license( version)? ?v? ?2( 0)?
sspl-1 | 7 | server | server side public license( v)?( 1)?
busl-1-1 | 7 | business | business source license( v| version)?( 1 1)?
commons-clause | 7 | commons | commons clause license condition( v1 0)?
polyform-nc | 7 | polyform | polyform noncommercial license( 1 0 0)?
polyform | 5 | polyform | polyform [a-z]+( [a-z]+)? license
json | 9 | evil | the software shall be used for good not evil
hippocratic | 7 | hippocratic | hippocratic license

all-rights-reserved | 9 | reserved | copyright .{0,80} all rights reserved
all-rights-reserved | 5 | reserved | all rights reserved
proprietary | 7 | confidential | (this (document|software|file) is )?(proprietary and confidential|confidential and proprietary)
proprietary | 7 | reproduced | may not be (copied|reproduced)( or distributed| distributed or transmitted)? without( the)?( prior)? (written )?permission
public-domain | 7 | domain | (released|dedicated|placed|is) (in|into|to) the public domain
public-domain | 3 | domain | public domain
noncommercial | 5 | commercial | for non ?commercial( use| purposes)? only
free-use | 3 | freely | may be freely (used|copied|distributed)
other | 3 | licensed | licensed under( the)?( terms of( the)?)? [a-z0-9]+ licen[sc]e
"""
