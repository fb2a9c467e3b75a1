"""DataFrame -> DataFrame operators of the forum analyses."""
