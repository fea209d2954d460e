"""Match replies to their original messages.

A reply is always sent by a recipient of the original back to its sender, strictly later. The three
matching rules differ in their additional conditions:

``turn``
    Same thread, and the immediately preceding message between the two parties. Under 20 minutes.
``first``
    Same thread, and the responder's earliest reply, including ties. Under 60 minutes.
``words``
    The latest original whose subject words all appear in the reply's subject. At most 30 minutes.

Undated messages are excluded. Duplicates and self-addressed messages are included.
"""
