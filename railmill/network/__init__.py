"""Graph analytics jobs that traverse paths of arbitrary length."""
