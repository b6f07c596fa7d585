"""Feature encoding, learners, and the experiments that compare them."""
