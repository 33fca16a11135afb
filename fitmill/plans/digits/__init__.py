"""Handwritten digits and the generative adversarial network (GAN) trained to generate them."""
