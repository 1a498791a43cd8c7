"""Readers and parsers for the raw feeds and the dimension inputs.

Every parser returns accepted rows and, where input can be malformed, a reject
table with a short reason, so each input line or page is accounted for once.
"""
