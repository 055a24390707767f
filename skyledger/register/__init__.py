"""The normalized register of attacks, their oblast links, weapons and casualties."""
