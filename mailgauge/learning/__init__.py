"""Models of email behaviour, trained only on data before a cut-off or on labels not held out."""
