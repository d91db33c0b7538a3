"""Whole licence texts as templates: all wording is mandatory but the marked regions.

The markup is that of ``license_scan``. Names of holders, list marks and wording
that published copies of the same licence vary in are optional or replaceable.
"""

_ISC_GRANT = "permission to use copy modify and <<optional>> or <<end>> distribute this software <<optional>> and its documentation <<end>> for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = (
    " the software is provided as|“as is|is” and <<any 12>> disclaims|disclaim all warranties with regard to this software including all implied warranties"
    " of merchantability and fitness in no event shall <<any 12>> be liable for any special direct indirect or consequential damages or any damages"
    " whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of"
    " or in connection with the use or performance of this software"
)

TEXTS = {
    "0bsd": _ISC_GRANT + _ISC_DISCLAIMER,
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    " <<optional>> 1|a|i <<end>> redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    " <<optional>> 2|b|ii <<end>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
    " in the documentation and or other materials provided with the distribution"
    " <<optional>> <<any 1>> all advertising materials mentioning features or use of this software must display the following acknowledgement|acknowledgment"
    " this product includes software developed by <<any 30>> <<end>>"
    " <<optional>> 3|4|c|d|iii <<end>> <<optional>> neither the name <<any 25>> may be used to endorse or promote products derived from this software"
    " without specific prior written permission <<end>>"
    " this software is provided by <<any 15>> as|“as is|is” and any express or implied warranties including but not limited to the implied warranties"
    " of merchantability and fitness for a particular purpose are disclaimed in no event shall <<any 15>> be liable for any direct indirect incidental"
    " special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits"
    " or business interruption however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise"
    " arising in any way out of the use of this software even if advised of the possibility of such damage",
    "isc": _ISC_GRANT + " provided that the above copyright notice and this permission notice appear in all copies" + _ISC_DISCLAIMER,
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files <<any 3>>"
    " to deal in <<optional>> the <<end>> software without restriction including without limitation the rights to use copy modify merge publish distribute"
    " sublicense|sublicence|sub <<optional>> license <<end>> and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    " the above copyright notice and this permission notice <<optional>> including the next paragraph <<end>> shall be included in all copies"
    " or substantial portions of the software the software is provided as|“as is|is” without warranty of any kind express or implied including but not limited to"
    " the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <<any 12>> be liable for any claim damages"
    " or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use"
    " or other dealings in the software",
}
