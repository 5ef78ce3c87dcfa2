"""Common stop words in English, German, French and Spanish."""

_ENGLISH = """a an and are as at be but by for from had has have he her his i in is it its not of on
    or she that the their they this to was we were which will with you"""
_GERMAN = """als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich
    im in ist mit nach nicht sich sie sind und von war wird zu"""
_FRENCH = """à au aux avec ce dans de des du elle en est et il je la le les ne nous on ou par pas
    plus pour que qui se son sont sur un une"""
_SPANISH = """a al como con de del el en es esta este la las lo los más no o para pero por que se
    sin su sus un una y"""

STOP_WORDS = frozenset(" ".join([_ENGLISH, _GERMAN, _FRENCH, _SPANISH]).split())
